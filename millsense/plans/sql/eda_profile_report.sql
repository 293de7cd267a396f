-- Class balance, failure rate per type, medians per label and label correlations in long form.
WITH s_class_balance AS (
-- Count and share per label value with the normal-to-failure imbalance ratio.
WITH n AS (
  SELECT count(machine_failure) AS n,
         count(*) FILTER (WHERE machine_failure = 0) AS n0,
         count(*) FILTER (WHERE machine_failure = 1) AS n1
  FROM telemetry
)
SELECT machine_failure AS label, CAST(count(*) AS BIGINT) AS count,
  round(100.0 * count(*) / any_value(n.n), 2) AS percentage,
  round(any_value(n.n0) / greatest(any_value(n.n1), 1), 2) AS imbalance_ratio
FROM telemetry, n WHERE machine_failure IS NOT NULL GROUP BY machine_failure
),
s_failure_rate_by_type AS (
-- Labelled readings, failures and failure percentage for L, M and H.
SELECT k.type,
  CAST(count(t.machine_failure) AS BIGINT) AS readings,
  CAST(count(*) FILTER (WHERE t.machine_failure = 1) AS BIGINT) AS failures,
  CASE WHEN count(t.machine_failure) = 0 THEN NULL
       ELSE 100.0 * count(*) FILTER (WHERE t.machine_failure = 1) / count(t.machine_failure) END AS failure_pct
FROM (VALUES ('L'), ('M'), ('H')) k(type) LEFT JOIN telemetry t ON t.type = k.type
GROUP BY k.type
),
s_medians_by_label AS (
-- Median of each sensor for labels 0 and 1, 2 dp.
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
), k AS (
  SELECT s.sensor, b.label FROM (VALUES ('air_temp_k'), ('process_temp_k'), ('speed_rpm'), ('torque_nm'),
    ('tool_wear_min')) s(sensor), (VALUES (0), (1)) b(label)
)
SELECT k.sensor, CAST(k.label AS INTEGER) AS label, round(quantile_cont(l.v, 0.5), 2) AS median
FROM k LEFT JOIN l ON l.sensor = k.sensor AND l.label = k.label
GROUP BY k.sensor, k.label
),
s_target_correlations AS (
-- Correlation of each sensor and the label with the label, 4 dp, ranked by signed value.
WITH t AS (
  SELECT udi, product_id, type, machine_failure, machine_id, read_at,
         CASE WHEN isnan(air_temp_k) THEN NULL ELSE air_temp_k END AS air_temp_k,
         CASE WHEN isnan(process_temp_k) THEN NULL ELSE process_temp_k END AS process_temp_k,
         CAST(speed_rpm AS DOUBLE) AS speed_rpm,
         CASE WHEN isnan(torque_nm) THEN NULL ELSE torque_nm END AS torque_nm,
         CAST(tool_wear_min AS DOUBLE) AS tool_wear_min
  FROM telemetry
), l AS (
  SELECT 1 AS pos, 'air_temp_k' AS feature, air_temp_k AS v, CAST(machine_failure AS DOUBLE) AS y FROM t UNION ALL
  SELECT 2, 'process_temp_k', process_temp_k, machine_failure FROM t UNION ALL
  SELECT 3, 'speed_rpm', speed_rpm, machine_failure FROM t UNION ALL
  SELECT 4, 'torque_nm', torque_nm, machine_failure FROM t UNION ALL
  SELECT 5, 'tool_wear_min', tool_wear_min, machine_failure FROM t UNION ALL
  SELECT 6, 'machine_failure', CAST(machine_failure AS DOUBLE), machine_failure FROM t
), r AS (
  SELECT pos, feature,
    CASE WHEN regr_sxx(y, v) * regr_syy(y, v) > 0 THEN regr_sxy(y, v) / sqrt(regr_sxx(y, v) * regr_syy(y, v)) END AS r
  FROM l WHERE v IS NOT NULL AND y IS NOT NULL GROUP BY pos, feature
)
SELECT feature, round(r, 4) AS r, CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, pos) AS INTEGER) AS rank FROM r
)
SELECT 'class_balance' AS section, coalesce(CAST(label AS VARCHAR), 'null') AS item, 'count' AS metric, CAST(count AS DOUBLE) AS value FROM s_class_balance
UNION ALL SELECT 'class_balance' AS section, coalesce(CAST(label AS VARCHAR), 'null') AS item, 'percentage' AS metric, CAST(percentage AS DOUBLE) AS value FROM s_class_balance
UNION ALL SELECT 'class_balance' AS section, coalesce(CAST(label AS VARCHAR), 'null') AS item, 'imbalance_ratio' AS metric, CAST(imbalance_ratio AS DOUBLE) AS value FROM s_class_balance
UNION ALL SELECT 'failure_rate_by_type' AS section, coalesce(CAST(type AS VARCHAR), 'null') AS item, 'readings' AS metric, CAST(readings AS DOUBLE) AS value FROM s_failure_rate_by_type
UNION ALL SELECT 'failure_rate_by_type' AS section, coalesce(CAST(type AS VARCHAR), 'null') AS item, 'failures' AS metric, CAST(failures AS DOUBLE) AS value FROM s_failure_rate_by_type
UNION ALL SELECT 'failure_rate_by_type' AS section, coalesce(CAST(type AS VARCHAR), 'null') AS item, 'failure_pct' AS metric, CAST(failure_pct AS DOUBLE) AS value FROM s_failure_rate_by_type
UNION ALL SELECT 'medians_by_label' AS section, coalesce(CAST(sensor AS VARCHAR), 'null') || '|' || coalesce(CAST(label AS VARCHAR), 'null') AS item, 'median' AS metric, CAST(median AS DOUBLE) AS value FROM s_medians_by_label
UNION ALL SELECT 'target_correlations' AS section, coalesce(CAST(feature AS VARCHAR), 'null') AS item, 'r' AS metric, CAST(r AS DOUBLE) AS value FROM s_target_correlations
UNION ALL SELECT 'target_correlations' AS section, coalesce(CAST(feature AS VARCHAR), 'null') AS item, 'rank' AS metric, CAST(rank AS DOUBLE) AS value FROM s_target_correlations
