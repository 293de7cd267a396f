-- Label-flag disagreements.
SELECT
  CAST(count(*) FILTER (WHERE machine_failure = 0 AND rnf = 1
    AND coalesce(twf, 0) + coalesce(hdf, 0) + coalesce(pwf, 0) + coalesce(osf, 0) = 0) AS BIGINT) AS rnf_only_no_failure,
  CAST(count(*) FILTER (WHERE machine_failure = 1 AND coalesce(twf, 0) + coalesce(hdf, 0) + coalesce(pwf, 0)
    + coalesce(osf, 0) + coalesce(rnf, 0) = 0) AS BIGINT) AS failure_no_mode
FROM telemetry
