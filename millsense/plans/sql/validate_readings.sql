-- Parsed sensors, validity and ordered error codes of every distinct request.
WITH r AS (
  SELECT * FROM scoring_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY submitted_at) = 1
), t AS (
  SELECT request_id, type,
    regexp_replace(air_temp_k, '^\s+|\s+$', '', 'g') AS a, regexp_replace(process_temp_k, '^\s+|\s+$', '', 'g') AS p,
    regexp_replace(speed_rpm, '^\s+|\s+$', '', 'g') AS s, regexp_replace(torque_nm, '^\s+|\s+$', '', 'g') AS q,
    regexp_replace(tool_wear_min, '^\s+|\s+$', '', 'g') AS w
  FROM r
), n AS (
  SELECT request_id, type,
    CASE WHEN regexp_full_match(a, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(a AS DOUBLE) END AS a,
    CASE WHEN regexp_full_match(p, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(p AS DOUBLE) END AS p,
    CASE WHEN regexp_full_match(s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(s AS DOUBLE) END AS s,
    CASE WHEN regexp_full_match(q, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(q AS DOUBLE) END AS q,
    CASE WHEN regexp_full_match(w, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(w AS DOUBLE) END AS w
  FROM t
), v AS (
  SELECT request_id, type,
    CASE WHEN isfinite(a) THEN a END AS air_temp_k, CASE WHEN isfinite(p) THEN p END AS process_temp_k,
    CASE WHEN isfinite(s) THEN s END AS speed_rpm, CASE WHEN isfinite(q) THEN q END AS torque_nm,
    CASE WHEN isfinite(w) THEN w END AS tool_wear_min
  FROM n
), e AS (
  SELECT *, list_filter([
      CASE WHEN type IS NULL OR type NOT IN ('L', 'M', 'H') THEN 'type' END,
      CASE WHEN air_temp_k IS NULL THEN 'air_temp_k' END, CASE WHEN process_temp_k IS NULL THEN 'process_temp_k' END,
      CASE WHEN speed_rpm IS NULL THEN 'speed_rpm' END, CASE WHEN torque_nm IS NULL THEN 'torque_nm' END,
      CASE WHEN tool_wear_min IS NULL THEN 'tool_wear_min' END], lambda x: x IS NOT NULL) AS errors
  FROM v
)
SELECT request_id, type, air_temp_k, process_temp_k, speed_rpm, torque_nm, tool_wear_min,
  len(errors) = 0 AS is_valid, errors
FROM e
