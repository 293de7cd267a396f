-- Gaussian kernel densities of the sensors and the gap, overall and per label, on 200 grid points.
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
), g AS (
  SELECT "column", 'all' AS grp, v FROM v UNION ALL
  SELECT "column", 'label_0', v FROM v WHERE machine_failure = 0 UNION ALL
  SELECT "column", 'label_1', v FROM v WHERE machine_failure = 1
), st AS (
  SELECT "column", grp, count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS mn, max(v) AS mx
  FROM g GROUP BY "column", grp HAVING count(*) >= 2 AND stddev_samp(v) > 0
), d AS (
  SELECT "column", grp, v, count(*) AS cnt FROM g GROUP BY ALL
), grid AS (
  SELECT st.*, i.point, st.mn + i.point * (st.mx - st.mn) / 199 AS x
  FROM st, (SELECT unnest(range(0, 200)) AS point) i
)
SELECT grid."column", grid.grp, CAST(grid.point AS INTEGER) AS point, grid.x,
  sum(d.cnt * exp(-0.5 * ((grid.x - d.v) / grid.h) * ((grid.x - d.v) / grid.h))) / (any_value(grid.n) * any_value(grid.h) * sqrt(2 * pi())) AS density
FROM grid JOIN d ON d."column" = grid."column" AND d.grp = grid.grp
GROUP BY grid."column", grid.grp, grid.point, grid.x
