WITH {{scored}},
pr_points AS (
  SELECT symbol, score,
         sum(count(*) FILTER (WHERE label = 1.0)) OVER w AS tp,
         sum(count(*) FILTER (WHERE label = 0.0)) OVER w AS fp,
         sum(count(*) FILTER (WHERE label = 1.0)) OVER (PARTITION BY symbol) AS P
  FROM scored GROUP BY symbol, score
  WINDOW w AS (PARTITION BY symbol ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
pr_steps AS (
  SELECT *, tp / P AS recall, tp / (tp + fp) AS precision,
         coalesce(lag(tp / P) OVER (PARTITION BY symbol ORDER BY score DESC), 0) AS recall0,
         coalesce(lag(tp / (tp + fp)) OVER (PARTITION BY symbol ORDER BY score DESC), tp / (tp + fp)) AS precision0
  FROM pr_points
),
pr AS (
  SELECT symbol, CASE WHEN max(P) > 0 THEN sum((recall - recall0) * (precision + precision0) / 2) END AS pr_auc
  FROM pr_steps GROUP BY ALL
)
SELECT symbol, pr_auc FROM pr
