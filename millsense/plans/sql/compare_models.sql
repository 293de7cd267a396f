-- Six holdout metrics per model ranked by rounded F1, then by name.
WITH g AS (
  SELECT model, probability AS score, count(*) FILTER (WHERE label = 1) AS pos,
    count(*) FILTER (WHERE label = 0) AS neg
  FROM prediction_log WHERE probability IS NOT NULL GROUP BY model, probability
), c AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, row_number() OVER w AS point,
    sum(pos) OVER (PARTITION BY model) AS P, sum(neg) OVER (PARTITION BY model) AS N
  FROM g WINDOW w AS (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING)
), a AS (
  SELECT model,
    round(CASE WHEN any_value(P) * any_value(N) > 0
      THEN sum(neg * (tp - pos / 2.0)) / (any_value(P) * any_value(N)) ELSE 0.5 END, 4) AS roc_auc,
    round(CASE WHEN any_value(P) > 0 THEN sum(pos / P * tp / (tp + fp)) ELSE 0 END, 4) AS average_precision
  FROM c GROUP BY model
), cm AS (
  SELECT model,
    count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
  FROM prediction_log GROUP BY model
), b AS (
  SELECT model,
    round(coalesce((tp + tn) / nullif(tp + tn + fp + fn, 0), 0), 4) AS accuracy,
    round(coalesce(tp / nullif(tp + fp, 0), 0), 4) AS precision,
    round(coalesce(tp / nullif(tp + fn, 0), 0), 4) AS recall,
    round(coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0), 4) AS f1
  FROM cm
)
SELECT b.model, accuracy, precision, recall, f1, coalesce(a.roc_auc, 0.5) AS roc_auc, coalesce(a.average_precision, 0) AS average_precision,
  CAST(row_number() OVER (ORDER BY f1 DESC, b.model) AS INTEGER) AS rank
FROM b LEFT JOIN a ON a.model = b.model
