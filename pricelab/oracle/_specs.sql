symbols AS (SELECT DISTINCT symbol FROM price_history),
first_pass AS (
  SELECT s.*,
         CASE
           WHEN process NOT IN ('EVALUATE', 'TRAIN', 'PREDICT') THEN 'bad_process'
           WHEN model_type NOT IN ('logistic', 'linear') THEN 'bad_model_type'
           WHEN (process = 'EVALUATE' AND (train_from IS NULL OR train_to IS NULL OR test_from IS NULL OR test_to IS NULL))
                OR (process = 'TRAIN' AND (train_from IS NULL OR train_to IS NULL))
                OR (process = 'PREDICT' AND prediction_date IS NULL) THEN 'missing_dates'
           WHEN coalesce(train_from >= train_to, false) OR coalesce(test_from >= test_to, false) THEN 'bad_range'
           WHEN coalesce(horizon <= 0, false) THEN 'bad_horizon'
           WHEN len(list_filter(features, lambda f: NOT coalesce(list_contains(
                    list_transform(['_open', '_open_sma_3', '_open_sma_5', '_open_sma_10', '_open_sma_15', '_open_sma_20', '_open_sma_3_rets_3', '_open_sma_3_rets_5', '_open_sma_3_rets_10', '_open_sma_3_rets_15', '_open_sma_3_rets_20', '_open_sma_5_rets_3', '_open_sma_5_rets_5', '_open_sma_5_rets_10', '_open_sma_5_rets_15', '_open_sma_5_rets_20', '_open_sma_10_rets_3', '_open_sma_10_rets_5', '_open_sma_10_rets_10', '_open_sma_10_rets_15', '_open_sma_10_rets_20', '_open_sma_15_rets_3', '_open_sma_15_rets_5', '_open_sma_15_rets_10', '_open_sma_15_rets_15', '_open_sma_15_rets_20', '_open_sma_20_rets_3', '_open_sma_20_rets_5', '_open_sma_20_rets_10', '_open_sma_20_rets_15', '_open_sma_20_rets_20'], lambda x: security || x), f), false))) > 0 THEN 'unknown_feature'
           WHEN target NOT IN (SELECT symbol FROM symbols) OR security NOT IN (SELECT symbol FROM symbols)
                OR target = security THEN 'unknown_symbol'
         END AS reason
  FROM model_specs s
),
spec_reasons AS (
  SELECT f.* REPLACE (
           CASE WHEN f.reason IS NULL AND f.process = 'PREDICT' AND NOT EXISTS (
                  SELECT 1 FROM first_pass t
                  WHERE t.process = 'TRAIN' AND t.reason IS NULL AND t.model_path = f.model_path)
                THEN 'missing_model' ELSE f.reason END AS reason)
  FROM first_pass f
),
valid AS (SELECT * EXCLUDE (reason) FROM spec_reasons WHERE reason IS NULL),
selection AS (
  SELECT spec_id, security || suffix AS feature, suffix, pos,
         CAST(row_number() OVER (PARTITION BY spec_id ORDER BY pos) AS INTEGER) AS ordinal
  FROM (SELECT spec_id, security, features,
               unnest(['_open', '_open_sma_3', '_open_sma_5', '_open_sma_10', '_open_sma_15', '_open_sma_20', '_open_sma_3_rets_3', '_open_sma_3_rets_5', '_open_sma_3_rets_10', '_open_sma_3_rets_15', '_open_sma_3_rets_20', '_open_sma_5_rets_3', '_open_sma_5_rets_5', '_open_sma_5_rets_10', '_open_sma_5_rets_15', '_open_sma_5_rets_20', '_open_sma_10_rets_3', '_open_sma_10_rets_5', '_open_sma_10_rets_10', '_open_sma_10_rets_15', '_open_sma_10_rets_20', '_open_sma_15_rets_3', '_open_sma_15_rets_5', '_open_sma_15_rets_10', '_open_sma_15_rets_15', '_open_sma_15_rets_20', '_open_sma_20_rets_3', '_open_sma_20_rets_5', '_open_sma_20_rets_10', '_open_sma_20_rets_15', '_open_sma_20_rets_20']) AS suffix,
               unnest(range(1, 32)) AS pos
        FROM valid)
  WHERE len(features) = 0 OR list_contains(features, security || suffix)
)