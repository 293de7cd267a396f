-- Count and rate of each failure-mode flag, rows with any mode, rows labelled failed.
SELECT 'twf' AS item, CAST(coalesce(sum(twf), 0) AS BIGINT) AS count, round(100 * avg(twf), 2) AS rate_pct FROM telemetry
UNION ALL SELECT 'hdf', CAST(coalesce(sum(hdf), 0) AS BIGINT), round(100 * avg(hdf), 2) FROM telemetry
UNION ALL SELECT 'pwf', CAST(coalesce(sum(pwf), 0) AS BIGINT), round(100 * avg(pwf), 2) FROM telemetry
UNION ALL SELECT 'osf', CAST(coalesce(sum(osf), 0) AS BIGINT), round(100 * avg(osf), 2) FROM telemetry
UNION ALL SELECT 'rnf', CAST(coalesce(sum(rnf), 0) AS BIGINT), round(100 * avg(rnf), 2) FROM telemetry
UNION ALL SELECT 'any_mode', CAST(count(*) FILTER (WHERE coalesce(twf, 0) + coalesce(hdf, 0) + coalesce(pwf, 0)
  + coalesce(osf, 0) + coalesce(rnf, 0) > 0) AS BIGINT), CAST(NULL AS DOUBLE) FROM telemetry
UNION ALL SELECT 'machine_failure', CAST(count(*) FILTER (WHERE machine_failure = 1) AS BIGINT), CAST(NULL AS DOUBLE) FROM telemetry
