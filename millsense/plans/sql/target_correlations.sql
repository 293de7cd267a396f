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
