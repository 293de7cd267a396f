-- Risk tier of each logged probability, unrounded, inclusive thresholds.
SELECT log_id, probability,
  CASE WHEN probability >= 0.60 THEN 'High' WHEN probability >= 0.20 THEN 'Medium'
       WHEN probability IS NOT NULL THEN 'Low' END AS risk_level
FROM prediction_log
