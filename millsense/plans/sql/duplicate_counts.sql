-- Surplus copies of whole rows, of udi values and of product_id values (NULL equals NULL).
SELECT
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM telemetry)) AS BIGINT) AS exact_duplicates,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT udi FROM telemetry)) AS BIGINT) AS udi_duplicates,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT product_id FROM telemetry)) AS BIGINT) AS product_id_duplicates
FROM telemetry
