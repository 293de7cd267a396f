-- Kaplan-Meier estimate of the hours from one failure of a machine to its next.
WITH c AS (
  SELECT udi, product_id, type, air_temp_k, process_temp_k, CAST(speed_rpm AS DOUBLE) AS speed_rpm, torque_nm,
    CAST(tool_wear_min AS DOUBLE) AS tool_wear_min, machine_failure, twf, hdf, pwf, osf, rnf, machine_id, read_at
  FROM telemetry
  WHERE udi IS NOT NULL AND machine_failure IN (0, 1) AND type IN ('L', 'M', 'H')
    AND air_temp_k IS NOT NULL AND NOT isnan(air_temp_k) AND process_temp_k IS NOT NULL AND NOT isnan(process_temp_k)
    AND speed_rpm IS NOT NULL AND torque_nm IS NOT NULL AND NOT isnan(torque_nm) AND tool_wear_min IS NOT NULL
), d AS (
  SELECT DISTINCT * FROM c
), m AS (
  SELECT udi, count(*) AS copies, max(read_at) AS mx FROM d GROUP BY udi
), t AS (
  SELECT d.udi, count(*) AS at_max FROM d JOIN m USING (udi) WHERE d.read_at = m.mx GROUP BY d.udi
), eligible AS (
  SELECT d.* FROM d JOIN m USING (udi) LEFT JOIN t USING (udi)
  WHERE m.copies = 1 OR (d.read_at = m.mx AND t.at_max = 1)
), f AS (
  SELECT DISTINCT machine_id, read_at FROM eligible WHERE machine_failure = 1 AND read_at IS NOT NULL
), l AS (
  SELECT machine_id, max(read_at) AS latest FROM eligible GROUP BY machine_id
), r AS (
  SELECT read_at, latest, lead(read_at) OVER (PARTITION BY machine_id ORDER BY read_at) AS next FROM f JOIN l USING (machine_id)
), h AS (
  SELECT (epoch_us(coalesce(next, latest)) - epoch_us(read_at)) // 3600000000 AS hours, next IS NOT NULL AS failed FROM r
), n AS (
  SELECT hours, count(*) AS runs, count(*) FILTER (WHERE failed) AS failures FROM h GROUP BY hours
), a AS (
  SELECT hours, CAST(sum(runs) OVER (ORDER BY hours DESC) AS BIGINT) AS at_risk, failures FROM n
)
SELECT hours, at_risk, failures, product(1 - failures / at_risk) OVER (ORDER BY hours) AS survival FROM a WHERE failures > 0
