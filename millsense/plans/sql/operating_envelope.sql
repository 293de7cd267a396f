-- Cell counts of normal and failed readings on three planes, with each label's torque p99.
WITH t AS (
  SELECT udi, product_id, type, machine_failure, machine_id, read_at,
         CASE WHEN isnan(air_temp_k) THEN NULL ELSE air_temp_k END AS air_temp_k,
         CASE WHEN isnan(process_temp_k) THEN NULL ELSE process_temp_k END AS process_temp_k,
         CAST(speed_rpm AS DOUBLE) AS speed_rpm,
         CASE WHEN isnan(torque_nm) THEN NULL ELSE torque_nm END AS torque_nm,
         CAST(tool_wear_min AS DOUBLE) AS tool_wear_min
  FROM telemetry
), lab AS (
  SELECT * FROM t WHERE machine_failure IN (0, 1)
), p AS (
  SELECT machine_failure, quantile_cont(torque_nm, 0.99) AS torque_p99 FROM lab GROUP BY machine_failure
), v AS (
  SELECT 'speed_torque' AS view, machine_failure, CAST(floor(speed_rpm / 50.0) AS BIGINT) AS x_bin,
    CAST(floor(torque_nm / 1.0) AS BIGINT) AS y_bin FROM lab WHERE speed_rpm IS NOT NULL AND torque_nm IS NOT NULL
  UNION ALL
  SELECT 'air_gap', machine_failure, CAST(floor(air_temp_k / 0.5) AS BIGINT),
    CAST(floor((process_temp_k - air_temp_k) / 0.2) AS BIGINT) FROM lab
    WHERE air_temp_k IS NOT NULL AND process_temp_k IS NOT NULL
  UNION ALL
  SELECT 'wear_torque', machine_failure, CAST(floor(tool_wear_min / 10.0) AS BIGINT),
    CAST(floor(torque_nm / 1.0) AS BIGINT) FROM lab WHERE tool_wear_min IS NOT NULL AND torque_nm IS NOT NULL
)
SELECT v.view, CAST(v.machine_failure AS INTEGER) AS label, v.x_bin, v.y_bin, CAST(count(*) AS BIGINT) AS count,
  any_value(p.torque_p99) AS torque_p99
FROM v JOIN p ON p.machine_failure = v.machine_failure
GROUP BY v.view, v.machine_failure, v.x_bin, v.y_bin
