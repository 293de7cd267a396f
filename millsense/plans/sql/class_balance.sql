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
