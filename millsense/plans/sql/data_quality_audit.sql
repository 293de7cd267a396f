-- The data-quality audit in long form: every check's values plus the pass verdict.
WITH s_missing_values AS (
-- Rows, stored columns, missing values per column (NaN counts as missing) and in total.
WITH c AS (
  SELECT count(*) AS n_rows,
    count(*) FILTER (WHERE udi IS NULL) AS udi,
    count(*) FILTER (WHERE product_id IS NULL) AS product_id,
    count(*) FILTER (WHERE type IS NULL) AS type,
    count(*) FILTER (WHERE air_temp_k IS NULL OR isnan(air_temp_k)) AS air_temp_k,
    count(*) FILTER (WHERE process_temp_k IS NULL OR isnan(process_temp_k)) AS process_temp_k,
    count(*) FILTER (WHERE speed_rpm IS NULL) AS speed_rpm,
    count(*) FILTER (WHERE torque_nm IS NULL OR isnan(torque_nm)) AS torque_nm,
    count(*) FILTER (WHERE tool_wear_min IS NULL) AS tool_wear_min,
    count(*) FILTER (WHERE machine_failure IS NULL) AS machine_failure,
    count(*) FILTER (WHERE twf IS NULL) AS twf,
    count(*) FILTER (WHERE hdf IS NULL) AS hdf,
    count(*) FILTER (WHERE pwf IS NULL) AS pwf,
    count(*) FILTER (WHERE osf IS NULL) AS osf,
    count(*) FILTER (WHERE rnf IS NULL) AS rnf,
    count(*) FILTER (WHERE machine_id IS NULL) AS machine_id,
    count(*) FILTER (WHERE read_at IS NULL) AS read_at
  FROM telemetry
)
SELECT 'rows' AS item, CAST(n_rows AS BIGINT) AS value FROM c
UNION ALL SELECT 'columns', 16 FROM c
UNION ALL SELECT 'udi', udi FROM c
UNION ALL SELECT 'product_id', product_id FROM c
UNION ALL SELECT 'type', type FROM c
UNION ALL SELECT 'air_temp_k', air_temp_k FROM c
UNION ALL SELECT 'process_temp_k', process_temp_k FROM c
UNION ALL SELECT 'speed_rpm', speed_rpm FROM c
UNION ALL SELECT 'torque_nm', torque_nm FROM c
UNION ALL SELECT 'tool_wear_min', tool_wear_min FROM c
UNION ALL SELECT 'machine_failure', machine_failure FROM c
UNION ALL SELECT 'twf', twf FROM c
UNION ALL SELECT 'hdf', hdf FROM c
UNION ALL SELECT 'pwf', pwf FROM c
UNION ALL SELECT 'osf', osf FROM c
UNION ALL SELECT 'rnf', rnf FROM c
UNION ALL SELECT 'machine_id', machine_id FROM c
UNION ALL SELECT 'read_at', read_at FROM c
UNION ALL SELECT 'total', udi + product_id + type + air_temp_k + process_temp_k + speed_rpm + torque_nm
  + tool_wear_min + machine_failure + twf + hdf + pwf + osf + rnf + machine_id + read_at FROM c
),
s_duplicate_counts AS (
-- Surplus copies of whole rows, of udi values and of product_id values (NULL equals NULL).
SELECT
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM telemetry)) AS BIGINT) AS exact_duplicates,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT udi FROM telemetry)) AS BIGINT) AS udi_duplicates,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT product_id FROM telemetry)) AS BIGINT) AS product_id_duplicates
FROM telemetry
),
s_category_distribution AS (
-- Count and share of every stored, non-null type value.
SELECT type, CAST(count(*) AS BIGINT) AS count,
  round(100.0 * count(*) / (SELECT count(type) FROM telemetry), 2) AS percentage
FROM telemetry WHERE type IS NOT NULL GROUP BY type
),
s_class_balance AS (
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
s_failure_mode_summary AS (
-- Count and rate of each failure-mode flag, rows with any mode, rows labelled failed.
SELECT 'twf' AS item, CAST(coalesce(sum(twf), 0) AS BIGINT) AS count, round(100 * avg(twf), 2) AS rate_pct FROM telemetry
UNION ALL SELECT 'hdf', CAST(coalesce(sum(hdf), 0) AS BIGINT), round(100 * avg(hdf), 2) FROM telemetry
UNION ALL SELECT 'pwf', CAST(coalesce(sum(pwf), 0) AS BIGINT), round(100 * avg(pwf), 2) FROM telemetry
UNION ALL SELECT 'osf', CAST(coalesce(sum(osf), 0) AS BIGINT), round(100 * avg(osf), 2) FROM telemetry
UNION ALL SELECT 'rnf', CAST(coalesce(sum(rnf), 0) AS BIGINT), round(100 * avg(rnf), 2) FROM telemetry
UNION ALL SELECT 'any_mode', CAST(count(*) FILTER (WHERE coalesce(twf, 0) + coalesce(hdf, 0) + coalesce(pwf, 0)
  + coalesce(osf, 0) + coalesce(rnf, 0) > 0) AS BIGINT), CAST(NULL AS DOUBLE) FROM telemetry
UNION ALL SELECT 'machine_failure', CAST(count(*) FILTER (WHERE machine_failure = 1) AS BIGINT), CAST(NULL AS DOUBLE) FROM telemetry
),
s_label_consistency AS (
-- Label-flag disagreements.
SELECT
  CAST(count(*) FILTER (WHERE machine_failure = 0 AND rnf = 1
    AND coalesce(twf, 0) + coalesce(hdf, 0) + coalesce(pwf, 0) + coalesce(osf, 0) = 0) AS BIGINT) AS rnf_only_no_failure,
  CAST(count(*) FILTER (WHERE machine_failure = 1 AND coalesce(twf, 0) + coalesce(hdf, 0) + coalesce(pwf, 0)
    + coalesce(osf, 0) + coalesce(rnf, 0) = 0) AS BIGINT) AS failure_no_mode
FROM telemetry
),
s_bound_violations AS (
-- Readings outside the inclusive plausibility bounds, per sensor; NULL and NaN never count.
WITH t AS (
  SELECT CASE WHEN isnan(air_temp_k) THEN NULL ELSE air_temp_k END AS air,
         CASE WHEN isnan(process_temp_k) THEN NULL ELSE process_temp_k END AS proc,
         CAST(speed_rpm AS DOUBLE) AS speed,
         CASE WHEN isnan(torque_nm) THEN NULL ELSE torque_nm END AS torque,
         CAST(tool_wear_min AS DOUBLE) AS wear
  FROM telemetry
)
SELECT 'air_temp_k' AS sensor, 273.15::DOUBLE AS low, 373.15::DOUBLE AS high,
  CAST(count(*) FILTER (WHERE air < 273.15 OR air > 373.15) AS BIGINT) AS violations FROM t
UNION ALL SELECT 'process_temp_k', 273.15, 373.15, count(*) FILTER (WHERE proc < 273.15 OR proc > 373.15) FROM t
UNION ALL SELECT 'speed_rpm', 100.0, 10000.0, count(*) FILTER (WHERE speed < 100 OR speed > 10000) FROM t
UNION ALL SELECT 'torque_nm', 0.1, 500.0, count(*) FILTER (WHERE torque < 0.1 OR torque > 500) FROM t
UNION ALL SELECT 'tool_wear_min', 0.0, 1000.0, count(*) FILTER (WHERE wear < 0 OR wear > 1000) FROM t
),
s_temperature_inversions AS (
-- Readings whose process temperature does not exceed the air temperature.
SELECT CAST(count(*) FILTER (WHERE process_temp_k <= air_temp_k
  AND NOT isnan(process_temp_k) AND NOT isnan(air_temp_k)) AS BIGINT) AS inversions
FROM telemetry
),
s_numeric_summary AS (
-- Count, mean, sample deviation, min, interpolated quartiles and max per sensor, 4 dp.
WITH t AS (
  SELECT udi, product_id, type, machine_failure, machine_id, read_at,
         CASE WHEN isnan(air_temp_k) THEN NULL ELSE air_temp_k END AS air_temp_k,
         CASE WHEN isnan(process_temp_k) THEN NULL ELSE process_temp_k END AS process_temp_k,
         CAST(speed_rpm AS DOUBLE) AS speed_rpm,
         CASE WHEN isnan(torque_nm) THEN NULL ELSE torque_nm END AS torque_nm,
         CAST(tool_wear_min AS DOUBLE) AS tool_wear_min
  FROM telemetry
), l AS (
  SELECT 'air_temp_k' AS sensor, air_temp_k AS v FROM t UNION ALL
  SELECT 'process_temp_k', process_temp_k FROM t UNION ALL
  SELECT 'speed_rpm', speed_rpm FROM t UNION ALL
  SELECT 'torque_nm', torque_nm FROM t UNION ALL
  SELECT 'tool_wear_min', tool_wear_min FROM t
)
SELECT sensor, CAST(count(v) AS BIGINT) AS count, round(avg(v), 4) AS mean, round(stddev_samp(v), 4) AS std,
  round(min(v), 4) AS min, round(quantile_cont(v, 0.25), 4) AS p25, round(quantile_cont(v, 0.5), 4) AS median,
  round(quantile_cont(v, 0.75), 4) AS p75, round(max(v), 4) AS max
FROM l GROUP BY sensor
)
SELECT 'missing_values' AS section, coalesce(CAST(item AS VARCHAR), 'null') AS item, 'value' AS metric, CAST(value AS DOUBLE) AS value FROM s_missing_values
UNION ALL SELECT 'duplicate_counts' AS section, 'all' AS item, 'exact_duplicates' AS metric, CAST(exact_duplicates AS DOUBLE) AS value FROM s_duplicate_counts
UNION ALL SELECT 'duplicate_counts' AS section, 'all' AS item, 'udi_duplicates' AS metric, CAST(udi_duplicates AS DOUBLE) AS value FROM s_duplicate_counts
UNION ALL SELECT 'duplicate_counts' AS section, 'all' AS item, 'product_id_duplicates' AS metric, CAST(product_id_duplicates AS DOUBLE) AS value FROM s_duplicate_counts
UNION ALL SELECT 'category_distribution' AS section, coalesce(CAST(type AS VARCHAR), 'null') AS item, 'count' AS metric, CAST(count AS DOUBLE) AS value FROM s_category_distribution
UNION ALL SELECT 'category_distribution' AS section, coalesce(CAST(type AS VARCHAR), 'null') AS item, 'percentage' AS metric, CAST(percentage AS DOUBLE) AS value FROM s_category_distribution
UNION ALL SELECT 'class_balance' AS section, coalesce(CAST(label AS VARCHAR), 'null') AS item, 'count' AS metric, CAST(count AS DOUBLE) AS value FROM s_class_balance
UNION ALL SELECT 'class_balance' AS section, coalesce(CAST(label AS VARCHAR), 'null') AS item, 'percentage' AS metric, CAST(percentage AS DOUBLE) AS value FROM s_class_balance
UNION ALL SELECT 'class_balance' AS section, coalesce(CAST(label AS VARCHAR), 'null') AS item, 'imbalance_ratio' AS metric, CAST(imbalance_ratio AS DOUBLE) AS value FROM s_class_balance
UNION ALL SELECT 'failure_mode_summary' AS section, coalesce(CAST(item AS VARCHAR), 'null') AS item, 'count' AS metric, CAST(count AS DOUBLE) AS value FROM s_failure_mode_summary
UNION ALL SELECT 'failure_mode_summary' AS section, coalesce(CAST(item AS VARCHAR), 'null') AS item, 'rate_pct' AS metric, CAST(rate_pct AS DOUBLE) AS value FROM s_failure_mode_summary
UNION ALL SELECT 'label_consistency' AS section, 'all' AS item, 'rnf_only_no_failure' AS metric, CAST(rnf_only_no_failure AS DOUBLE) AS value FROM s_label_consistency
UNION ALL SELECT 'label_consistency' AS section, 'all' AS item, 'failure_no_mode' AS metric, CAST(failure_no_mode AS DOUBLE) AS value FROM s_label_consistency
UNION ALL SELECT 'bound_violations' AS section, coalesce(CAST(sensor AS VARCHAR), 'null') AS item, 'low' AS metric, CAST(low AS DOUBLE) AS value FROM s_bound_violations
UNION ALL SELECT 'bound_violations' AS section, coalesce(CAST(sensor AS VARCHAR), 'null') AS item, 'high' AS metric, CAST(high AS DOUBLE) AS value FROM s_bound_violations
UNION ALL SELECT 'bound_violations' AS section, coalesce(CAST(sensor AS VARCHAR), 'null') AS item, 'violations' AS metric, CAST(violations AS DOUBLE) AS value FROM s_bound_violations
UNION ALL SELECT 'temperature_inversions' AS section, 'all' AS item, 'inversions' AS metric, CAST(inversions AS DOUBLE) AS value FROM s_temperature_inversions
UNION ALL SELECT 'numeric_summary' AS section, coalesce(CAST(sensor AS VARCHAR), 'null') AS item, 'count' AS metric, CAST(count AS DOUBLE) AS value FROM s_numeric_summary
UNION ALL SELECT 'numeric_summary' AS section, coalesce(CAST(sensor AS VARCHAR), 'null') AS item, 'mean' AS metric, CAST(mean AS DOUBLE) AS value FROM s_numeric_summary
UNION ALL SELECT 'numeric_summary' AS section, coalesce(CAST(sensor AS VARCHAR), 'null') AS item, 'std' AS metric, CAST(std AS DOUBLE) AS value FROM s_numeric_summary
UNION ALL SELECT 'numeric_summary' AS section, coalesce(CAST(sensor AS VARCHAR), 'null') AS item, 'min' AS metric, CAST(min AS DOUBLE) AS value FROM s_numeric_summary
UNION ALL SELECT 'numeric_summary' AS section, coalesce(CAST(sensor AS VARCHAR), 'null') AS item, 'p25' AS metric, CAST(p25 AS DOUBLE) AS value FROM s_numeric_summary
UNION ALL SELECT 'numeric_summary' AS section, coalesce(CAST(sensor AS VARCHAR), 'null') AS item, 'median' AS metric, CAST(median AS DOUBLE) AS value FROM s_numeric_summary
UNION ALL SELECT 'numeric_summary' AS section, coalesce(CAST(sensor AS VARCHAR), 'null') AS item, 'p75' AS metric, CAST(p75 AS DOUBLE) AS value FROM s_numeric_summary
UNION ALL SELECT 'numeric_summary' AS section, coalesce(CAST(sensor AS VARCHAR), 'null') AS item, 'max' AS metric, CAST(max AS DOUBLE) AS value FROM s_numeric_summary
UNION ALL SELECT 'verdict', 'all', 'passed', CASE WHEN (SELECT sum(violations) FROM s_bound_violations) + (SELECT inversions FROM s_temperature_inversions) = 0 THEN 1.0 ELSE 0.0 END
