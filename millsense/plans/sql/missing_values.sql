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
