-- Class, probability (4 dp) and risk tier of every valid request under the saved logistic classifier.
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
), c AS (
  SELECT
    coalesce(max(value) FILTER (WHERE param = 'intercept'), 0) AS b0,
    coalesce(max(value) FILTER (WHERE param = 'type_h'), 0) AS th, coalesce(max(value) FILTER (WHERE param = 'type_l'), 0) AS tl,
    coalesce(max(value) FILTER (WHERE param = 'type_m'), 0) AS tm,
    coalesce(max(value) FILTER (WHERE param = 'air_temp_k'), 0) AS ca, coalesce(max(value) FILTER (WHERE param = 'process_temp_k'), 0) AS cp,
    coalesce(max(value) FILTER (WHERE param = 'speed_rpm'), 0) AS cs, coalesce(max(value) FILTER (WHERE param = 'torque_nm'), 0) AS cq,
    coalesce(max(value) FILTER (WHERE param = 'tool_wear_min'), 0) AS cw, coalesce(max(value) FILTER (WHERE param = 'temp_diff_k'), 0) AS cd,
    coalesce(max(value) FILTER (WHERE param = 'temp_ratio'), 0) AS cr, coalesce(max(value) FILTER (WHERE param = 'power_w'), 0) AS cpw,
    coalesce(max(value) FILTER (WHERE param = 'overstrain'), 0) AS co
  FROM model_params WHERE model = 'failure_classifier'
), z AS (
  SELECT request_id, b0
    + CASE WHEN th = 0 THEN 0 ELSE th * (CASE WHEN type = 'H' THEN 1.0 ELSE 0.0 END) END
    + CASE WHEN tl = 0 THEN 0 ELSE tl * (CASE WHEN type = 'L' THEN 1.0 ELSE 0.0 END) END
    + CASE WHEN tm = 0 THEN 0 ELSE tm * (CASE WHEN type = 'M' THEN 1.0 ELSE 0.0 END) END
    + CASE WHEN ca = 0 THEN 0 ELSE ca * air_temp_k END + CASE WHEN cp = 0 THEN 0 ELSE cp * process_temp_k END
    + CASE WHEN cs = 0 THEN 0 ELSE cs * speed_rpm END + CASE WHEN cq = 0 THEN 0 ELSE cq * torque_nm END
    + CASE WHEN cw = 0 THEN 0 ELSE cw * tool_wear_min END
    + CASE WHEN cd = 0 THEN 0 ELSE cd * (process_temp_k - air_temp_k) END
    + CASE WHEN cr = 0 THEN 0 ELSE cr * (process_temp_k / air_temp_k) END
    + CASE WHEN cpw = 0 THEN 0 ELSE cpw * (torque_nm * (speed_rpm * (2 * pi() / 60))) END
    + CASE WHEN co = 0 THEN 0 ELSE co * (torque_nm * tool_wear_min) END AS z
  FROM e, c WHERE len(errors) = 0
), p AS (
  SELECT request_id, 1.0 / (1.0 + exp(-z)) AS p FROM z
)
SELECT request_id, CAST(CASE WHEN p > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS predicted_failure,
  round(p, 4) AS failure_probability,
  CASE WHEN p >= 0.60 THEN 'High' WHEN p >= 0.20 THEN 'Medium' ELSE 'Low' END AS risk_level
FROM p
