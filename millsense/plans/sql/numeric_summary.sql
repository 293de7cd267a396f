-- Count, mean, sample deviation, min, interpolated quartiles and max per sensor, 4 dp.
WITH t AS (
  SELECT udi, product_id, type, machine_failure, machine_id, read_at,
         CASE WHEN isnan(air_temp_k) THEN NULL ELSE air_temp_k END AS air_temp_k,
         CASE WHEN isnan(process_temp_k) THEN NULL ELSE process_temp_k END AS process_temp_k,
         CAST(speed_rpm AS DOUBLE) AS speed_rpm,
         CASE WHEN isnan(torque_nm) THEN NULL ELSE torque_nm END AS torque_nm,
         CAST(tool_wear_min AS DOUBLE) AS tool_wear_min
  FROM telemetry
), l AS (
  SELECT 'air_temp_k' AS sensor, air_temp_k AS v FROM t UNION ALL
  SELECT 'process_temp_k', process_temp_k FROM t UNION ALL
  SELECT 'speed_rpm', speed_rpm FROM t UNION ALL
  SELECT 'torque_nm', torque_nm FROM t UNION ALL
  SELECT 'tool_wear_min', tool_wear_min FROM t
)
SELECT sensor, CAST(count(v) AS BIGINT) AS count, round(avg(v), 4) AS mean, round(stddev_samp(v), 4) AS std,
  round(min(v), 4) AS min, round(quantile_cont(v, 0.25), 4) AS p25, round(quantile_cont(v, 0.5), 4) AS median,
  round(quantile_cont(v, 0.75), 4) AS p75, round(max(v), 4) AS max
FROM l GROUP BY sensor
