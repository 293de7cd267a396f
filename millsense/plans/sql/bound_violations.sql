-- Readings outside the inclusive plausibility bounds, per sensor; NULL and NaN never count.
WITH t AS (
  SELECT CASE WHEN isnan(air_temp_k) THEN NULL ELSE air_temp_k END AS air,
         CASE WHEN isnan(process_temp_k) THEN NULL ELSE process_temp_k END AS proc,
         CAST(speed_rpm AS DOUBLE) AS speed,
         CASE WHEN isnan(torque_nm) THEN NULL ELSE torque_nm END AS torque,
         CAST(tool_wear_min AS DOUBLE) AS wear
  FROM telemetry
)
SELECT 'air_temp_k' AS sensor, 273.15::DOUBLE AS low, 373.15::DOUBLE AS high,
  CAST(count(*) FILTER (WHERE air < 273.15 OR air > 373.15) AS BIGINT) AS violations FROM t
UNION ALL SELECT 'process_temp_k', 273.15, 373.15, count(*) FILTER (WHERE proc < 273.15 OR proc > 373.15) FROM t
UNION ALL SELECT 'speed_rpm', 100.0, 10000.0, count(*) FILTER (WHERE speed < 100 OR speed > 10000) FROM t
UNION ALL SELECT 'torque_nm', 0.1, 500.0, count(*) FILTER (WHERE torque < 0.1 OR torque > 500) FROM t
UNION ALL SELECT 'tool_wear_min', 0.0, 1000.0, count(*) FILTER (WHERE wear < 0 OR wear > 1000) FROM t
