WITH {{default_features}},
long AS (
  SELECT symbol, year, feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM (SELECT symbol, year(date) AS year, SPY_open, SPY_open_sma_3, SPY_open_sma_5, SPY_open_sma_10, SPY_open_sma_15, SPY_open_sma_20, SPY_open_sma_3_rets_3, SPY_open_sma_3_rets_5, SPY_open_sma_3_rets_10, SPY_open_sma_3_rets_15, SPY_open_sma_3_rets_20, SPY_open_sma_5_rets_3, SPY_open_sma_5_rets_5, SPY_open_sma_5_rets_10, SPY_open_sma_5_rets_15, SPY_open_sma_5_rets_20, SPY_open_sma_10_rets_3, SPY_open_sma_10_rets_5, SPY_open_sma_10_rets_10, SPY_open_sma_10_rets_15, SPY_open_sma_10_rets_20, SPY_open_sma_15_rets_3, SPY_open_sma_15_rets_5, SPY_open_sma_15_rets_10, SPY_open_sma_15_rets_15, SPY_open_sma_15_rets_20, SPY_open_sma_20_rets_3, SPY_open_sma_20_rets_5, SPY_open_sma_20_rets_10, SPY_open_sma_20_rets_15, SPY_open_sma_20_rets_20 FROM defaults)
       UNPIVOT INCLUDE NULLS (value FOR feature IN (SPY_open, SPY_open_sma_3, SPY_open_sma_5, SPY_open_sma_10, SPY_open_sma_15, SPY_open_sma_20, SPY_open_sma_3_rets_3, SPY_open_sma_3_rets_5, SPY_open_sma_3_rets_10, SPY_open_sma_3_rets_15, SPY_open_sma_3_rets_20, SPY_open_sma_5_rets_3, SPY_open_sma_5_rets_5, SPY_open_sma_5_rets_10, SPY_open_sma_5_rets_15, SPY_open_sma_5_rets_20, SPY_open_sma_10_rets_3, SPY_open_sma_10_rets_5, SPY_open_sma_10_rets_10, SPY_open_sma_10_rets_15, SPY_open_sma_10_rets_20, SPY_open_sma_15_rets_3, SPY_open_sma_15_rets_5, SPY_open_sma_15_rets_10, SPY_open_sma_15_rets_15, SPY_open_sma_15_rets_20, SPY_open_sma_20_rets_3, SPY_open_sma_20_rets_5, SPY_open_sma_20_rets_10, SPY_open_sma_20_rets_15, SPY_open_sma_20_rets_20))
)
SELECT symbol, feature, year, count(*) AS rows, avg(value) AS mean, stddev_pop(value) AS std,
       count(*) FILTER (WHERE value IS NULL) / count(*) AS null_share
FROM long GROUP BY symbol, feature, year
