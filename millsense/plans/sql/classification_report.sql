-- Per-class precision, recall, F1 and support, accuracy, macro and weighted averages.
WITH cm AS (
  SELECT model,
    count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
  FROM prediction_log GROUP BY model
), k AS (
  SELECT model, tn, fp, fn, tp, tn + fp + fn + tp AS n,
    coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
    coalesce(2 * tn / nullif(2 * tn + fn + fp, 0), 0) AS f0,
    coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    tn + fp AS s0, tp + fn AS s1
  FROM cm
)
SELECT model, '0' AS row, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM k
UNION ALL SELECT model, '1', p1, r1, f1, s1 FROM k
UNION ALL SELECT model, 'accuracy', NULL, NULL, coalesce((tp + tn) / nullif(n, 0), 0), n FROM k
UNION ALL SELECT model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM k
UNION ALL SELECT model, 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(n, 0), 0),
  coalesce((r0 * s0 + r1 * s1) / nullif(n, 0), 0), coalesce((f0 * s0 + f1 * s1) / nullif(n, 0), 0), n FROM k
