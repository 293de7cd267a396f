-- ROC points per model: the origin, then one per distinct score from the highest down.
WITH g AS (
  SELECT model, probability AS score, count(*) FILTER (WHERE label = 1) AS pos,
    count(*) FILTER (WHERE label = 0) AS neg
  FROM prediction_log WHERE probability IS NOT NULL GROUP BY model, probability
), c AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, row_number() OVER w AS point,
    sum(pos) OVER (PARTITION BY model) AS P, sum(neg) OVER (PARTITION BY model) AS N
  FROM g WINDOW w AS (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING)
)
SELECT model, 0 AS point, CAST(NULL AS DOUBLE) AS threshold, 0.0 / nullif(any_value(N), 0) AS fpr,
  0.0 / nullif(any_value(P), 0) AS tpr FROM c GROUP BY model
UNION ALL
SELECT model, CAST(point AS INTEGER), score, fp / nullif(N, 0), tp / nullif(P, 0) FROM c
