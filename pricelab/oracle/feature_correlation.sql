WITH {{matrix}},
long AS (
  SELECT symbol, date, feature, CASE WHEN NOT isnan(value) THEN value END AS value
  FROM matrix UNPIVOT INCLUDE NULLS (value FOR feature IN (SPY_open, SPY_open_sma_3, SPY_open_sma_5, SPY_open_sma_10, SPY_open_sma_15, SPY_open_sma_20, SPY_open_sma_3_rets_3, SPY_open_sma_3_rets_5, SPY_open_sma_3_rets_10, SPY_open_sma_3_rets_15, SPY_open_sma_3_rets_20, SPY_open_sma_5_rets_3, SPY_open_sma_5_rets_5, SPY_open_sma_5_rets_10, SPY_open_sma_5_rets_15, SPY_open_sma_5_rets_20, SPY_open_sma_10_rets_3, SPY_open_sma_10_rets_5, SPY_open_sma_10_rets_10, SPY_open_sma_10_rets_15, SPY_open_sma_10_rets_20, SPY_open_sma_15_rets_3, SPY_open_sma_15_rets_5, SPY_open_sma_15_rets_10, SPY_open_sma_15_rets_15, SPY_open_sma_15_rets_20, SPY_open_sma_20_rets_3, SPY_open_sma_20_rets_5, SPY_open_sma_20_rets_10, SPY_open_sma_20_rets_15, SPY_open_sma_20_rets_20))
),
pairs AS (
  SELECT a.symbol, a.feature AS f1, b.feature AS f2,
         CASE WHEN a.value IS NOT NULL AND b.value IS NOT NULL THEN a.value END AS x, CASE WHEN a.value IS NOT NULL AND b.value IS NOT NULL THEN b.value END AS y
  FROM long a JOIN long b ON a.symbol = b.symbol AND a.date = b.date AND a.feature < b.feature
)
SELECT symbol, f1, f2,
       CASE WHEN count(x) >= 2 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
       count(x) AS n
FROM pairs GROUP BY ALL
