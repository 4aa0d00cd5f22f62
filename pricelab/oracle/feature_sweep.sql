WITH {{split_rows}},
chosen AS (
  SELECT l.*, v.model_type FROM split_long l
  JOIN selection s ON s.spec_id = l.spec_id AND s.feature = l.feature
  JOIN valid v ON v.spec_id = l.spec_id
  WHERE v.model_type = 'logistic'
),
cov AS (
  SELECT spec_id, feature, covar_pop(value, label) AS covariance
  FROM chosen WHERE split = 'train' GROUP BY ALL
),
signed AS (
  SELECT c.spec_id, c.feature, c.split, c.label, sign(v.covariance) * c.value AS score
  FROM chosen c JOIN cov v USING (spec_id, feature)
),
per_score AS (
  SELECT spec_id, feature, split, score,
         count(*) FILTER (WHERE label = 1.0) AS pos, count(*) FILTER (WHERE label = 0.0) AS neg
  FROM signed GROUP BY ALL
),
below AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY spec_id, feature, split ORDER BY score
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM per_score
),
roc AS (
  SELECT spec_id, feature, split,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
  FROM below GROUP BY ALL
)
SELECT c.spec_id, c.feature, c.covariance,
       CASE WHEN c.covariance = 0 AND tr.auc IS NOT NULL THEN 0.5 ELSE tr.auc END AS train_roc_auc,
       CASE WHEN c.covariance = 0 AND te.auc IS NOT NULL THEN 0.5 ELSE te.auc END AS test_roc_auc
FROM cov c
LEFT JOIN roc tr ON tr.spec_id = c.spec_id AND tr.feature = c.feature AND tr.split = 'train'
LEFT JOIN roc te ON te.spec_id = c.spec_id AND te.feature = c.feature AND te.split = 'test'
