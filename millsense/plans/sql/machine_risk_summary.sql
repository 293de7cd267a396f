-- Per machine: readings, failure rate, outlier rate under the saved forest and mean failure probability
-- under the saved logistic classifier.
WITH RECURSIVE t AS (
  SELECT udi, machine_id, read_at, machine_failure, type, air_temp_k AS f0, process_temp_k AS f1, CAST(speed_rpm AS DOUBLE) AS f2,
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
), c AS (
  SELECT
    coalesce(max(value) FILTER (WHERE param = 'intercept'), 0) AS b0,
    coalesce(max(value) FILTER (WHERE param = 'type_h'), 0) AS th, coalesce(max(value) FILTER (WHERE param = 'type_l'), 0) AS tl,
    coalesce(max(value) FILTER (WHERE param = 'type_m'), 0) AS tm,
    coalesce(max(value) FILTER (WHERE param = 'air_temp_k'), 0) AS ca, coalesce(max(value) FILTER (WHERE param = 'process_temp_k'), 0) AS cp,
    coalesce(max(value) FILTER (WHERE param = 'speed_rpm'), 0) AS cs, coalesce(max(value) FILTER (WHERE param = 'torque_nm'), 0) AS cq,
    coalesce(max(value) FILTER (WHERE param = 'tool_wear_min'), 0) AS cw, coalesce(max(value) FILTER (WHERE param = 'temp_diff_k'), 0) AS cd,
    coalesce(max(value) FILTER (WHERE param = 'temp_ratio'), 0) AS cr, coalesce(max(value) FILTER (WHERE param = 'power_w'), 0) AS cpw,
    coalesce(max(value) FILTER (WHERE param = 'overstrain'), 0) AS co
  FROM model_params WHERE model = 'failure_classifier'
), pr AS (
  SELECT rid, 1.0 / (1.0 + exp(-(b0
    + CASE WHEN th = 0 THEN 0 ELSE th * (CASE WHEN type = 'H' THEN 1.0 ELSE 0.0 END) END
    + CASE WHEN tl = 0 THEN 0 ELSE tl * (CASE WHEN type = 'L' THEN 1.0 ELSE 0.0 END) END
    + CASE WHEN tm = 0 THEN 0 ELSE tm * (CASE WHEN type = 'M' THEN 1.0 ELSE 0.0 END) END
    + CASE WHEN ca = 0 THEN 0 ELSE ca * f0 END + CASE WHEN cp = 0 THEN 0 ELSE cp * f1 END
    + CASE WHEN cs = 0 THEN 0 ELSE cs * f2 END + CASE WHEN cq = 0 THEN 0 ELSE cq * f3 END
    + CASE WHEN cw = 0 THEN 0 ELSE cw * f4 END + CASE WHEN cd = 0 THEN 0 ELSE cd * f5 END
    + CASE WHEN cr = 0 THEN 0 ELSE cr * f6 END + CASE WHEN cpw = 0 THEN 0 ELSE cpw * f7 END
    + CASE WHEN co = 0 THEN 0 ELSE co * f8 END))) AS p
  FROM flagged, c
), per_row AS (
  SELECT f.machine_id, f.is_anomaly, pr.p FROM flagged f JOIN pr USING (rid)
), base AS (
  SELECT machine_id, count(*) AS readings, count(*) FILTER (WHERE machine_failure = 1) AS failures,
    count(machine_failure) AS labelled FROM telemetry GROUP BY machine_id
), s AS (
  SELECT machine_id, count(*) AS n_scored, count(*) FILTER (WHERE is_anomaly) AS outliers, avg(p) AS mean_p
  FROM per_row GROUP BY machine_id
)
SELECT base.machine_id, CAST(readings AS BIGINT) AS readings, CAST(failures AS BIGINT) AS failures,
  100.0 * failures / nullif(labelled, 0) AS failure_rate_pct, CAST(coalesce(outliers, 0) AS BIGINT) AS outliers,
  100.0 * outliers / nullif(n_scored, 0) AS outlier_rate_pct, mean_p AS mean_failure_probability
FROM base LEFT JOIN s USING (machine_id)
