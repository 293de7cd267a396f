-- Median of each sensor for labels 0 and 1, 2 dp.
WITH t AS (
  SELECT udi, product_id, type, machine_failure, machine_id, read_at,
         CASE WHEN isnan(air_temp_k) THEN NULL ELSE air_temp_k END AS air_temp_k,
         CASE WHEN isnan(process_temp_k) THEN NULL ELSE process_temp_k END AS process_temp_k,
         CAST(speed_rpm AS DOUBLE) AS speed_rpm,
         CASE WHEN isnan(torque_nm) THEN NULL ELSE torque_nm END AS torque_nm,
         CAST(tool_wear_min AS DOUBLE) AS tool_wear_min
  FROM telemetry
), l AS (
  SELECT 'air_temp_k' AS sensor, machine_failure AS label, air_temp_k AS v FROM t UNION ALL
  SELECT 'process_temp_k', machine_failure, process_temp_k FROM t UNION ALL
  SELECT 'speed_rpm', machine_failure, speed_rpm FROM t UNION ALL
  SELECT 'torque_nm', machine_failure, torque_nm FROM t UNION ALL
  SELECT 'tool_wear_min', machine_failure, tool_wear_min FROM t
), k AS (
  SELECT s.sensor, b.label FROM (VALUES ('air_temp_k'), ('process_temp_k'), ('speed_rpm'), ('torque_nm'),
    ('tool_wear_min')) s(sensor), (VALUES (0), (1)) b(label)
)
SELECT k.sensor, CAST(k.label AS INTEGER) AS label, round(quantile_cont(l.v, 0.5), 2) AS median
FROM k LEFT JOIN l ON l.sensor = k.sensor AND l.label = k.label
GROUP BY k.sensor, k.label
