-- Raw-score range and the interpolated 0.96 quantile of the saved forest over eligible readings.
WITH RECURSIVE c AS (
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
), x AS (
  SELECT row_number() OVER () AS rid, air_temp_k AS f0, process_temp_k AS f1, speed_rpm AS f2, torque_nm AS f3,
    tool_wear_min AS f4, process_temp_k - air_temp_k AS f5,
    CASE WHEN air_temp_k = 0 THEN NULL ELSE process_temp_k / air_temp_k END AS f6,
    torque_nm * (speed_rpm * (2 * pi() / 60)) AS f7, torque_nm * tool_wear_min AS f8
  FROM eligible
), nodes AS (
  SELECT DISTINCT * FROM outlier_forest
), walk(rid, tree, node, done) AS (
  SELECT x.rid, tr.tree, 0, false FROM x, (SELECT DISTINCT tree FROM nodes) tr
  UNION ALL
  SELECT rid, tree, coalesce(nxt, node), nxt IS NULL FROM (
    SELECT w.rid, w.tree, w.node,
      CASE WHEN (CASE n.feature WHEN 'air_temp_k' THEN x.f0 WHEN 'process_temp_k' THEN x.f1 WHEN 'speed_rpm' THEN x.f2
        WHEN 'torque_nm' THEN x.f3 WHEN 'tool_wear_min' THEN x.f4 WHEN 'temp_diff_k' THEN x.f5 WHEN 'temp_ratio' THEN x.f6
        WHEN 'power_w' THEN x.f7 WHEN 'overstrain' THEN x.f8 END) < n.cut THEN n.left_child ELSE n.right_child END AS nxt
    FROM walk w JOIN nodes n ON n.tree = w.tree AND n.node = w.node JOIN x ON x.rid = w.rid
    WHERE n.feature IS NOT NULL AND NOT w.done
  )
), leaf AS (
  SELECT w.rid, avg(n.depth + CASE WHEN n.size > 2 THEN 2 * (ln(n.size - 1) + 0.5772156649) - 2.0 * (n.size - 1) / n.size
    WHEN n.size = 2 THEN 1.0 ELSE 0.0 END) AS mean_path
  FROM walk w JOIN nodes n ON n.tree = w.tree AND n.node = w.node WHERE n.feature IS NULL OR w.done GROUP BY w.rid
), params AS (
  SELECT max(value) FILTER (WHERE param = 'sample_size') AS m, max(value) FILTER (WHERE param = 'threshold') AS thr,
    max(value) FILTER (WHERE param = 'score_min') AS smin, max(value) FILTER (WHERE param = 'score_max') AS smax
  FROM model_params WHERE model = 'outlier_forest'
), scored AS (
  SELECT x.*, pow(2.0, -leaf.mean_path / (CASE WHEN m > 2 THEN 2 * (ln(m - 1) + 0.5772156649) - 2.0 * (m - 1) / m
      WHEN m = 2 THEN 1.0 ELSE 0.0 END)) AS raw_score, thr, smin, smax
  FROM x JOIN leaf USING (rid), params
), q AS (
  SELECT count(*) AS n, min(raw_score) AS score_min, max(raw_score) AS score_max,
    quantile_cont(raw_score, 0.96) AS threshold FROM scored
)
SELECT CAST(n AS BIGINT) AS n, score_min, score_max, threshold,
  CAST((SELECT count(*) FROM scored WHERE raw_score > q.threshold) AS BIGINT) AS flagged
FROM q
