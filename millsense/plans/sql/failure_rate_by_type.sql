-- Labelled readings, failures and failure percentage for L, M and H.
SELECT k.type,
  CAST(count(t.machine_failure) AS BIGINT) AS readings,
  CAST(count(*) FILTER (WHERE t.machine_failure = 1) AS BIGINT) AS failures,
  CASE WHEN count(t.machine_failure) = 0 THEN NULL
       ELSE 100.0 * count(*) FILTER (WHERE t.machine_failure = 1) / count(t.machine_failure) END AS failure_pct
FROM (VALUES ('L'), ('M'), ('H')) k(type) LEFT JOIN telemetry t ON t.type = k.type
GROUP BY k.type
