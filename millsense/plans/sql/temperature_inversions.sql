-- Readings whose process temperature does not exceed the air temperature.
SELECT CAST(count(*) FILTER (WHERE process_temp_k <= air_temp_k
  AND NOT isnan(process_temp_k) AND NOT isnan(air_temp_k)) AS BIGINT) AS inversions
FROM telemetry
