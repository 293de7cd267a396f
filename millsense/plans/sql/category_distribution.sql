-- Count and share of every stored, non-null type value.
SELECT type, CAST(count(*) AS BIGINT) AS count,
  round(100.0 * count(*) / (SELECT count(type) FROM telemetry), 2) AS percentage
FROM telemetry WHERE type IS NOT NULL GROUP BY type
