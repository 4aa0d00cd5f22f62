rates AS (
  SELECT symbol,
         count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy,
         count(*) FILTER (WHERE label = 1.0) AS P, count(*) FILTER (WHERE label = 0.0) AS N,
         count(*) FILTER (WHERE label = 1.0 AND prediction = 1.0) AS TP,
         count(*) FILTER (WHERE label = 0.0 AND prediction = 0.0) AS TN,
         count(*) FILTER (WHERE label = 0.0 AND prediction = 1.0) AS FP,
         count(*) FILTER (WHERE label = 1.0 AND prediction = 0.0) AS FN,
         count(*) AS T
  FROM scored GROUP BY symbol
),
weighted AS (
  SELECT symbol, accuracy,
         (P / T) * coalesce(TP / nullif(P, 0), 0) + (N / T) * coalesce(TN / nullif(N, 0), 0) AS weighted_tpr,
         (P / T) * coalesce(FP / nullif(N, 0), 0) + (N / T) * coalesce(FN / nullif(P, 0), 0) AS weighted_fpr,
         N AS label_0, P AS label_1, TN + FN AS pred_0, TP + FP AS pred_1
  FROM rates
)
