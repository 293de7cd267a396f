-- The deployable model with the best rounded holdout F1; earlier candidates win ties.
WITH cm AS (
  SELECT model,
    count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
  FROM prediction_log
  WHERE model IN ('Logistic Regression (Balanced)', 'Random Forest', 'XGBoost')
  GROUP BY model
)
SELECT model, round(coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0), 4) AS f1
FROM cm
ORDER BY f1 DESC, list_position(['Logistic Regression (Balanced)', 'Random Forest', 'XGBoost'], model)
LIMIT 1
