WITH {{scored}},
pts AS (
  SELECT symbol, score AS threshold,
         sum(count(*) FILTER (WHERE label = 1.0)) OVER w AS tp,
         sum(count(*) FILTER (WHERE label = 0.0)) OVER w AS fp,
         sum(count(*) FILTER (WHERE label = 1.0)) OVER (PARTITION BY symbol) AS P
  FROM scored GROUP BY symbol, score
  WINDOW w AS (PARTITION BY symbol ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
pr AS (SELECT symbol, threshold, tp / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp / P END AS recall FROM pts)
SELECT symbol, threshold, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM pr
