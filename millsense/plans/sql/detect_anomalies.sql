-- Outlier flag, label and normalised score (4 dp) of every valid request under the saved forest.
WITH RECURSIVE r AS (
  SELECT * FROM scoring_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY submitted_at) = 1
), c AS (
  SELECT request_id, type,
    regexp_replace(air_temp_k, '^\s+|\s+$', '', 'g') AS a, regexp_replace(process_temp_k, '^\s+|\s+$', '', 'g') AS p,
    regexp_replace(speed_rpm, '^\s+|\s+$', '', 'g') AS s, regexp_replace(torque_nm, '^\s+|\s+$', '', 'g') AS q,
    regexp_replace(tool_wear_min, '^\s+|\s+$', '', 'g') AS w
  FROM r
), n AS (
  SELECT request_id, type,
    CASE WHEN regexp_full_match(a, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(a AS DOUBLE) END AS f0,
    CASE WHEN regexp_full_match(p, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(p AS DOUBLE) END AS f1,
    CASE WHEN regexp_full_match(s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(s AS DOUBLE) END AS f2,
    CASE WHEN regexp_full_match(q, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(q AS DOUBLE) END AS f3,
    CASE WHEN regexp_full_match(w, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(w AS DOUBLE) END AS f4
  FROM c
), t AS (
  SELECT * FROM n WHERE type IN ('L', 'M', 'H') AND isfinite(f0) AND isfinite(f1) AND isfinite(f2) AND isfinite(f3) AND isfinite(f4)
), x AS (
  SELECT request_id AS rid, *, f1 - f0 AS f5, CASE WHEN f0 = 0 THEN NULL ELSE f1 / f0 END AS f6,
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
SELECT request_id, is_anomaly, anomaly_label, round(anomaly_norm, 4) AS anomaly_score FROM flagged
