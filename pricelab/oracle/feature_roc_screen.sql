WITH {{long}},
lscored AS (SELECT symbol, feature, value AS score, label FROM long),
per_score AS (
  SELECT symbol, feature, score, count(*) FILTER (WHERE label = 1.0) AS pos, count(*) FILTER (WHERE label = 0.0) AS neg
  FROM lscored GROUP BY ALL
),
below AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY symbol, feature ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM per_score
),
roc AS (
  SELECT symbol, feature, sum(pos) AS P, sum(neg) AS N,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0
              THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc
  FROM below GROUP BY ALL
)
SELECT symbol, feature, roc_auc, CAST(P + N AS BIGINT) AS n, CAST(P AS BIGINT) AS positives FROM roc
