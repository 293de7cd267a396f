-- Pearson r of every ordered pair among the five sensors and the label, pairwise-complete rows.
WITH t AS (
  SELECT udi, product_id, type, machine_failure, machine_id, read_at,
         CASE WHEN isnan(air_temp_k) THEN NULL ELSE air_temp_k END AS air_temp_k,
         CASE WHEN isnan(process_temp_k) THEN NULL ELSE process_temp_k END AS process_temp_k,
         CAST(speed_rpm AS DOUBLE) AS speed_rpm,
         CASE WHEN isnan(torque_nm) THEN NULL ELSE torque_nm END AS torque_nm,
         CAST(tool_wear_min AS DOUBLE) AS tool_wear_min
  FROM telemetry
), l AS (
  SELECT row_number() OVER () AS rid, * FROM t
), long AS (
  SELECT rid, 'air_temp_k' AS c, air_temp_k AS v FROM l UNION ALL
  SELECT rid, 'process_temp_k', process_temp_k FROM l UNION ALL
  SELECT rid, 'speed_rpm', speed_rpm FROM l UNION ALL
  SELECT rid, 'torque_nm', torque_nm FROM l UNION ALL
  SELECT rid, 'tool_wear_min', tool_wear_min FROM l UNION ALL
  SELECT rid, 'machine_failure', CAST(machine_failure AS DOUBLE) FROM l
), p AS (
  SELECT a.c AS x, b.c AS y, regr_sxy(b.v, a.v) AS sxy, regr_sxx(b.v, a.v) AS sxx, regr_syy(b.v, a.v) AS syy
  FROM long a JOIN long b ON a.rid = b.rid
  WHERE a.v IS NOT NULL AND b.v IS NOT NULL
  GROUP BY a.c, b.c
)
SELECT x, y, CASE WHEN sxx * syy > 0 THEN sxy / sqrt(sxx * syy) END AS r FROM p
