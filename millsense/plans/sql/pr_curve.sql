-- Precision-recall points per distinct score, the end point and the prevalence baseline.
WITH g AS (
  SELECT model, probability AS score, count(*) FILTER (WHERE label = 1) AS pos,
    count(*) FILTER (WHERE label = 0) AS neg
  FROM prediction_log WHERE probability IS NOT NULL GROUP BY model, probability
), c AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, row_number() OVER w AS point,
    sum(pos) OVER (PARTITION BY model) AS P, sum(neg) OVER (PARTITION BY model) AS N
  FROM g WINDOW w AS (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING)
)
SELECT model, CAST(point AS INTEGER) AS point, score AS threshold, tp / (tp + fp) AS precision,
  tp / nullif(P, 0) AS recall, P / nullif(P + N, 0) AS baseline FROM c
UNION ALL
SELECT model, CAST(max(point) + 1 AS INTEGER), NULL, 1.0, 0.0, any_value(P) / nullif(any_value(P) + any_value(N), 0)
FROM c GROUP BY model
