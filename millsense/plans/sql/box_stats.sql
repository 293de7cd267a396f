-- Quartiles, 1.5 IQR whiskers and points beyond, per sensor and label.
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
), v AS (
  SELECT * FROM l WHERE v IS NOT NULL AND label IN (0, 1)
), q AS (
  SELECT sensor, label, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
    quantile_cont(v, 0.75) AS q3 FROM v GROUP BY sensor, label
), w AS (
  SELECT q.sensor, q.label, q.q1, q.median, q.q3,
    min(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
    max(v.v) FILTER (WHERE v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
  FROM q JOIN v ON v.sensor = q.sensor AND v.label = q.label
  GROUP BY q.sensor, q.label, q.q1, q.median, q.q3
)
SELECT w.sensor, CAST(w.label AS INTEGER) AS label, w.q1, w.median, w.q3, w.whisker_low, w.whisker_high,
  CAST(count(*) FILTER (WHERE v.v < w.whisker_low OR v.v > w.whisker_high) AS BIGINT) AS beyond
FROM w JOIN v ON v.sensor = w.sensor AND v.label = w.label
GROUP BY ALL
