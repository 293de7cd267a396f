-- Per product type: readings, failures and heat, power and overstrain breaches.
WITH t AS (
  SELECT udi, product_id, type, machine_failure, machine_id, read_at,
         CASE WHEN isnan(air_temp_k) THEN NULL ELSE air_temp_k END AS air_temp_k,
         CASE WHEN isnan(process_temp_k) THEN NULL ELSE process_temp_k END AS process_temp_k,
         CAST(speed_rpm AS DOUBLE) AS speed_rpm,
         CASE WHEN isnan(torque_nm) THEN NULL ELSE torque_nm END AS torque_nm,
         CAST(tool_wear_min AS DOUBLE) AS tool_wear_min
  FROM telemetry
), f AS (
  SELECT type, machine_failure, process_temp_k - air_temp_k AS gap,
    torque_nm * (speed_rpm * (2 * pi() / 60)) / 1000.0 AS kw, torque_nm * tool_wear_min AS strain FROM t
)
SELECT k.type, CAST(count(f.type) AS BIGINT) AS readings,
  CAST(count(*) FILTER (WHERE f.machine_failure = 1) AS BIGINT) AS failures,
  CAST(count(*) FILTER (WHERE f.gap < 8.9) AS BIGINT) AS heat,
  CAST(count(*) FILTER (WHERE NOT (f.kw BETWEEN 2.0 AND 9.0)) AS BIGINT) AS power,
  CAST(count(*) FILTER (WHERE f.strain > 9000) AS BIGINT) AS overstrain
FROM (VALUES ('L'), ('M'), ('H')) k(type) LEFT JOIN f ON f.type = k.type GROUP BY k.type
