WITH {{scored}},
per_score AS (
  SELECT symbol, score, count(*) FILTER (WHERE label = 1.0) AS pos, count(*) FILTER (WHERE label = 0.0) AS neg
  FROM scored GROUP BY ALL
),
below AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY symbol ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM per_score
),
roc AS (
  SELECT symbol, sum(pos) AS P, sum(neg) AS N,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0
              THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc
  FROM below GROUP BY ALL
),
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
),{{rates}}
SELECT symbol, metric, value FROM (
  UNPIVOT (
    SELECT w.symbol, CAST(r.roc_auc AS DOUBLE) AS roc_auc, CAST(p.pr_auc AS DOUBLE) AS pr_auc,
           CAST(w.accuracy AS DOUBLE) AS accuracy, CAST(w.weighted_tpr AS DOUBLE) AS weighted_tpr,
           CAST(w.weighted_fpr AS DOUBLE) AS weighted_fpr, CAST(w.label_0 AS DOUBLE) AS label_0,
           CAST(w.label_1 AS DOUBLE) AS label_1, CAST(w.pred_0 AS DOUBLE) AS pred_0, CAST(w.pred_1 AS DOUBLE) AS pred_1
    FROM weighted w JOIN roc r USING (symbol) JOIN pr p USING (symbol))
  ON roc_auc, pr_auc, accuracy, weighted_tpr, weighted_fpr, label_0, label_1, pred_0, pred_1
  INTO NAME metric VALUE value)
