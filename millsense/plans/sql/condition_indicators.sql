-- Thermal gap, spindle kW and overstrain with their dashboard status, per reading.
WITH t AS (
  SELECT udi, product_id, type, machine_failure, machine_id, read_at,
         CASE WHEN isnan(air_temp_k) THEN NULL ELSE air_temp_k END AS air_temp_k,
         CASE WHEN isnan(process_temp_k) THEN NULL ELSE process_temp_k END AS process_temp_k,
         CAST(speed_rpm AS DOUBLE) AS speed_rpm,
         CASE WHEN isnan(torque_nm) THEN NULL ELSE torque_nm END AS torque_nm,
         CAST(tool_wear_min AS DOUBLE) AS tool_wear_min
  FROM telemetry
), f AS (
  SELECT udi, machine_id, read_at, process_temp_k - air_temp_k AS gap_k,
    torque_nm * (speed_rpm * (2 * pi() / 60)) / 1000.0 AS power_kw, torque_nm * tool_wear_min AS overstrain FROM t
)
SELECT udi, machine_id, read_at, gap_k,
  CASE WHEN gap_k < 8.9 THEN 'critical' WHEN gap_k IS NOT NULL THEN 'normal' END AS gap_status,
  power_kw, CASE WHEN power_kw BETWEEN 2.0 AND 9.0 THEN 'safe' WHEN power_kw IS NOT NULL THEN 'breach' END AS power_status,
  overstrain, CASE WHEN overstrain > 9000 THEN 'critical' WHEN overstrain IS NOT NULL THEN 'nominal' END AS overstrain_status
FROM f
