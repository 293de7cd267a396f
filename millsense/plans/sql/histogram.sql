-- Density histograms of the sensors and the gap: bin width min(Sturges, Freedman-Diaconis), empty bins kept.
WITH t AS (
  SELECT machine_failure,
    CASE WHEN isnan(air_temp_k) THEN NULL ELSE air_temp_k END AS a,
    CASE WHEN isnan(process_temp_k) THEN NULL ELSE process_temp_k END AS p,
    CAST(speed_rpm AS DOUBLE) AS s, CASE WHEN isnan(torque_nm) THEN NULL ELSE torque_nm END AS q,
    CAST(tool_wear_min AS DOUBLE) AS w
  FROM telemetry
), l AS (
  SELECT 'air_temp_k' AS "column", machine_failure, a AS v FROM t UNION ALL
  SELECT 'process_temp_k', machine_failure, p FROM t UNION ALL
  SELECT 'speed_rpm', machine_failure, s FROM t UNION ALL
  SELECT 'torque_nm', machine_failure, q FROM t UNION ALL
  SELECT 'tool_wear_min', machine_failure, w FROM t UNION ALL
  SELECT 'temp_diff_k', machine_failure, p - a FROM t
), v AS (
  SELECT * FROM l WHERE v IS NOT NULL
), st AS (
  SELECT "column", count(*) AS n, min(v) AS mn, max(v) AS mx, avg(v) AS mean, quantile_cont(v, 0.5) AS median,
    quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
  FROM v GROUP BY "column"
), w AS (
  SELECT *, mx - mn AS rng,
    CASE WHEN iqr > 0 THEN least((mx - mn) / (log2(n) + 1), 2 * iqr * pow(n, -1.0 / 3.0)) ELSE (mx - mn) / (log2(n) + 1) END AS bw
  FROM st
), k AS (
  SELECT "column", n, mean, median,
    CASE WHEN rng > 0 THEN mn ELSE mn - 0.5 END AS lo, CASE WHEN rng > 0 THEN mx ELSE mx + 0.5 END AS hi,
    CASE WHEN rng > 0 THEN greatest(1, CAST(ceil(rng / bw) AS BIGINT)) ELSE 1 END AS k
  FROM w
), kk AS (
  SELECT *, (hi - lo) / k AS width FROM k
), bins AS (
  SELECT kk."column", b.bin, kk.k, kk.n, kk.mean, kk.median, kk.width,
    kk.lo + (b.bin - 1) * kk.width AS lower,
    CASE WHEN b.bin = kk.k THEN kk.hi ELSE kk.lo + b.bin * kk.width END AS upper
  FROM kk, LATERAL (SELECT unnest(range(1, kk.k + 1)) AS bin) b
), c AS (
  SELECT b."column", b.bin, count(v.v) AS cnt
  FROM bins b LEFT JOIN v ON v."column" = b."column" AND v.v >= b.lower
    AND (v.v < b.upper OR (b.bin = b.k AND v.v <= b.upper))
  GROUP BY b."column", b.bin
)
SELECT b."column", CAST(b.bin AS INTEGER) AS bin, b.lower, b.upper, CAST(c.cnt AS BIGINT) AS count,
  c.cnt / (b.n * b.width) AS density, b.mean, b.median
FROM bins b JOIN c ON c."column" = b."column" AND c.bin = b.bin
