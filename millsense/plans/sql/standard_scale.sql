-- The nine numeric features of each eligible reading, z-scored with population statistics.
WITH c AS (
  SELECT udi, product_id, type, air_temp_k, process_temp_k, CAST(speed_rpm AS DOUBLE) AS speed_rpm, torque_nm,
    CAST(tool_wear_min AS DOUBLE) AS tool_wear_min, machine_failure, twf, hdf, pwf, osf, rnf, machine_id, read_at
  FROM telemetry
  WHERE udi IS NOT NULL AND machine_failure IN (0, 1) AND type IN ('L', 'M', 'H')
    AND air_temp_k IS NOT NULL AND NOT isnan(air_temp_k) AND process_temp_k IS NOT NULL AND NOT isnan(process_temp_k)
    AND speed_rpm IS NOT NULL AND torque_nm IS NOT NULL AND NOT isnan(torque_nm) AND tool_wear_min IS NOT NULL
), d AS (
  SELECT DISTINCT * FROM c
), m AS (
  SELECT udi, count(*) AS copies, max(read_at) AS mx FROM d GROUP BY udi
), t AS (
  SELECT d.udi, count(*) AS at_max FROM d JOIN m USING (udi) WHERE d.read_at = m.mx GROUP BY d.udi
), eligible AS (
  SELECT d.* FROM d JOIN m USING (udi) LEFT JOIN t USING (udi)
  WHERE m.copies = 1 OR (d.read_at = m.mx AND t.at_max = 1)
), f AS (
  SELECT udi, air_temp_k, process_temp_k, speed_rpm, torque_nm, tool_wear_min,
    process_temp_k - air_temp_k AS temp_diff_k,
    CASE WHEN air_temp_k = 0 THEN NULL ELSE process_temp_k / air_temp_k END AS temp_ratio,
    torque_nm * (speed_rpm * (2 * pi() / 60)) AS power_w, torque_nm * tool_wear_min AS overstrain
  FROM eligible
), s AS (
  SELECT avg(air_temp_k) AS m1, coalesce(nullif(stddev_pop(air_temp_k), 0), 1) AS s1,
    avg(process_temp_k) AS m2, coalesce(nullif(stddev_pop(process_temp_k), 0), 1) AS s2,
    avg(speed_rpm) AS m3, coalesce(nullif(stddev_pop(speed_rpm), 0), 1) AS s3,
    avg(torque_nm) AS m4, coalesce(nullif(stddev_pop(torque_nm), 0), 1) AS s4,
    avg(tool_wear_min) AS m5, coalesce(nullif(stddev_pop(tool_wear_min), 0), 1) AS s5,
    avg(temp_diff_k) AS m6, coalesce(nullif(stddev_pop(temp_diff_k), 0), 1) AS s6,
    avg(temp_ratio) AS m7, coalesce(nullif(stddev_pop(temp_ratio), 0), 1) AS s7,
    avg(power_w) AS m8, coalesce(nullif(stddev_pop(power_w), 0), 1) AS s8,
    avg(overstrain) AS m9, coalesce(nullif(stddev_pop(overstrain), 0), 1) AS s9
  FROM f
)
SELECT udi, (air_temp_k - m1) / s1 AS air_temp_k, (process_temp_k - m2) / s2 AS process_temp_k,
  (speed_rpm - m3) / s3 AS speed_rpm, (torque_nm - m4) / s4 AS torque_nm, (tool_wear_min - m5) / s5 AS tool_wear_min,
  (temp_diff_k - m6) / s6 AS temp_diff_k, (temp_ratio - m7) / s7 AS temp_ratio, (power_w - m8) / s8 AS power_w,
  (overstrain - m9) / s9 AS overstrain
FROM f, s
