-- Balanced weight per label and the positive-class weight from the training quotas.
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
), k AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE machine_failure = 0) AS n0,
    count(*) FILTER (WHERE machine_failure = 1) AS n1 FROM eligible
), tr AS (
  SELECT n, n0, n1, n - CAST(ceil(0.2 * n) AS BIGINT) AS n_train FROM k
), q AS (
  SELECT n, n0, n1, n_train, (n_train * n0) // n AS q0, (n_train * n1) // n AS q1,
    (n_train * n0) % n AS r0, (n_train * n1) % n AS r1 FROM tr
), quota AS (
  SELECT n0, n1,
    q0 + CASE WHEN n_train - q0 - q1 > 0 AND r0 >= r1 THEN 1 ELSE 0 END AS train0,
    q1 + CASE WHEN n_train - q0 - q1 > 0 AND r1 > r0 THEN 1 ELSE 0 END AS train1
  FROM q
)
SELECT 0 AS label, CAST(train0 AS BIGINT) AS count, (train0 + train1) / (2.0 * train0) AS balanced_weight,
  train0 / nullif(train1, 0) AS pos_weight FROM quota WHERE train0 > 0
UNION ALL
SELECT 1, CAST(train1 AS BIGINT), (train0 + train1) / (2.0 * train1), train0 / nullif(train1, 0) FROM quota WHERE train1 > 0
