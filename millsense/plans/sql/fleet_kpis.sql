-- Units, failures, outliers under the saved forest and the type mix over every delivered reading.
WITH RECURSIVE t AS (
  SELECT udi, machine_id, read_at, machine_failure, air_temp_k AS f0, process_temp_k AS f1, CAST(speed_rpm AS DOUBLE) AS f2,
    torque_nm AS f3, CAST(tool_wear_min AS DOUBLE) AS f4
  FROM telemetry
  WHERE air_temp_k IS NOT NULL AND NOT isnan(air_temp_k) AND process_temp_k IS NOT NULL AND NOT isnan(process_temp_k)
    AND speed_rpm IS NOT NULL AND torque_nm IS NOT NULL AND NOT isnan(torque_nm) AND tool_wear_min IS NOT NULL
), x AS (
  SELECT row_number() OVER () AS rid, *, f1 - f0 AS f5, CASE WHEN f0 = 0 THEN NULL ELSE f1 / f0 END AS f6,
    f3 * (f2 * (2 * pi() / 60)) AS f7, f3 * f4 AS f8
  FROM t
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
), flagged AS (
  SELECT *, raw_score > thr AS is_anomaly, CASE WHEN raw_score > thr THEN 'Anomaly' ELSE 'Normal' END AS anomaly_label,
    least(greatest((raw_score - smin) / greatest(smax - smin, 1e-6), 0.0), 1.0) AS anomaly_norm
  FROM scored
)
SELECT CAST((SELECT count(*) FROM telemetry) AS BIGINT) AS units,
  CAST((SELECT count(*) FILTER (WHERE machine_failure = 1) FROM telemetry) AS BIGINT) AS failures,
  100.0 * (SELECT count(*) FILTER (WHERE machine_failure = 1) FROM telemetry) / (SELECT count(*) FROM telemetry) AS failure_rate_pct,
  CAST((SELECT count(*) FILTER (WHERE is_anomaly) FROM flagged) AS BIGINT) AS outliers,
  100.0 * (SELECT count(*) FILTER (WHERE is_anomaly) FROM flagged) / (SELECT count(*) FROM telemetry) AS outlier_rate_pct,
  100.0 * (SELECT count(*) FILTER (WHERE type = 'L') FROM telemetry) / (SELECT count(*) FROM telemetry) AS type_l_pct,
  100.0 * (SELECT count(*) FILTER (WHERE type = 'M') FROM telemetry) / (SELECT count(*) FROM telemetry) AS type_m_pct,
  100.0 * (SELECT count(*) FILTER (WHERE type = 'H') FROM telemetry) / (SELECT count(*) FROM telemetry) AS type_h_pct
