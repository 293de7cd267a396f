-- Per machine quality counts over the whole telemetry table: readings, failures, rows with a missing sensor, rows with a bound violation, inversions.
WITH t AS (
  SELECT machine_id, machine_failure,
    CASE WHEN isnan(air_temp_k) THEN NULL ELSE air_temp_k END AS a,
    CASE WHEN isnan(process_temp_k) THEN NULL ELSE process_temp_k END AS p,
    CAST(speed_rpm AS DOUBLE) AS s,
    CASE WHEN isnan(torque_nm) THEN NULL ELSE torque_nm END AS q,
    CAST(tool_wear_min AS DOUBLE) AS w
  FROM telemetry
)
SELECT machine_id, CAST(count(*) AS BIGINT) AS readings,
  CAST(count(*) FILTER (WHERE machine_failure = 1) AS BIGINT) AS failures,
  CAST(count(*) FILTER (WHERE a IS NULL OR p IS NULL OR s IS NULL OR q IS NULL OR w IS NULL) AS BIGINT) AS missing,
  CAST(count(*) FILTER (WHERE coalesce(a < 273.15 OR a > 373.15, false) OR coalesce(p < 273.15 OR p > 373.15, false)
    OR coalesce(s < 100 OR s > 10000, false) OR coalesce(q < 0.1 OR q > 500, false)
    OR coalesce(w < 0 OR w > 1000, false)) AS BIGINT) AS bound_violations,
  CAST(count(*) FILTER (WHERE p <= a) AS BIGINT) AS inversions
FROM t GROUP BY machine_id
