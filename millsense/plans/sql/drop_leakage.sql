-- Engineered readings without identifiers, failure-mode flags or the label.
WITH t AS (
  SELECT udi, product_id, type, machine_failure, machine_id, read_at,
         CASE WHEN isnan(air_temp_k) THEN NULL ELSE air_temp_k END AS air_temp_k,
         CASE WHEN isnan(process_temp_k) THEN NULL ELSE process_temp_k END AS process_temp_k,
         CAST(speed_rpm AS DOUBLE) AS speed_rpm,
         CASE WHEN isnan(torque_nm) THEN NULL ELSE torque_nm END AS torque_nm,
         CAST(tool_wear_min AS DOUBLE) AS tool_wear_min
  FROM telemetry
)
SELECT type, air_temp_k, process_temp_k, speed_rpm, torque_nm, tool_wear_min, machine_id, read_at,
  process_temp_k - air_temp_k AS temp_diff_k,
  CASE WHEN air_temp_k = 0 THEN NULL ELSE process_temp_k / air_temp_k END AS temp_ratio,
  torque_nm * (speed_rpm * (2 * pi() / 60)) AS power_w,
  torque_nm * tool_wear_min AS overstrain
FROM t
