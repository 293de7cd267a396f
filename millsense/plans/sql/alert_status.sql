-- Operator alert of each logged prediction.
SELECT log_id,
  CASE WHEN prediction = 1 OR probability >= 0.50 THEN 'FAILURE WARNING'
       WHEN probability >= 0.20 THEN 'ELEVATED RISK'
       WHEN probability IS NOT NULL THEN 'NOMINAL HEALTH' END AS status
FROM prediction_log
