-- Type indicators in the order H, L, M; anything but an exact level gives zeros.
SELECT udi, type,
  CASE WHEN type = 'H' THEN 1.0 ELSE 0.0 END AS type_h,
  CASE WHEN type = 'L' THEN 1.0 ELSE 0.0 END AS type_l,
  CASE WHEN type = 'M' THEN 1.0 ELSE 0.0 END AS type_m
FROM telemetry
