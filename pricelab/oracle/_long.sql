{{matrix}},
complete AS (
  SELECT * FROM matrix
  WHERE volume IS NOT NULL AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high) AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close) AND label IS NOT NULL AND NOT isnan(label) AND SPY_open IS NOT NULL AND NOT isnan(SPY_open) AND SPY_open_sma_3 IS NOT NULL AND NOT isnan(SPY_open_sma_3) AND SPY_open_sma_5 IS NOT NULL AND NOT isnan(SPY_open_sma_5) AND SPY_open_sma_10 IS NOT NULL AND NOT isnan(SPY_open_sma_10) AND SPY_open_sma_15 IS NOT NULL AND NOT isnan(SPY_open_sma_15) AND SPY_open_sma_20 IS NOT NULL AND NOT isnan(SPY_open_sma_20) AND SPY_open_sma_3_rets_3 IS NOT NULL AND NOT isnan(SPY_open_sma_3_rets_3) AND SPY_open_sma_3_rets_5 IS NOT NULL AND NOT isnan(SPY_open_sma_3_rets_5) AND SPY_open_sma_3_rets_10 IS NOT NULL AND NOT isnan(SPY_open_sma_3_rets_10) AND SPY_open_sma_3_rets_15 IS NOT NULL AND NOT isnan(SPY_open_sma_3_rets_15) AND SPY_open_sma_3_rets_20 IS NOT NULL AND NOT isnan(SPY_open_sma_3_rets_20) AND SPY_open_sma_5_rets_3 IS NOT NULL AND NOT isnan(SPY_open_sma_5_rets_3) AND SPY_open_sma_5_rets_5 IS NOT NULL AND NOT isnan(SPY_open_sma_5_rets_5) AND SPY_open_sma_5_rets_10 IS NOT NULL AND NOT isnan(SPY_open_sma_5_rets_10) AND SPY_open_sma_5_rets_15 IS NOT NULL AND NOT isnan(SPY_open_sma_5_rets_15) AND SPY_open_sma_5_rets_20 IS NOT NULL AND NOT isnan(SPY_open_sma_5_rets_20) AND SPY_open_sma_10_rets_3 IS NOT NULL AND NOT isnan(SPY_open_sma_10_rets_3) AND SPY_open_sma_10_rets_5 IS NOT NULL AND NOT isnan(SPY_open_sma_10_rets_5) AND SPY_open_sma_10_rets_10 IS NOT NULL AND NOT isnan(SPY_open_sma_10_rets_10) AND SPY_open_sma_10_rets_15 IS NOT NULL AND NOT isnan(SPY_open_sma_10_rets_15) AND SPY_open_sma_10_rets_20 IS NOT NULL AND NOT isnan(SPY_open_sma_10_rets_20) AND SPY_open_sma_15_rets_3 IS NOT NULL AND NOT isnan(SPY_open_sma_15_rets_3) AND SPY_open_sma_15_rets_5 IS NOT NULL AND NOT isnan(SPY_open_sma_15_rets_5) AND SPY_open_sma_15_rets_10 IS NOT NULL AND NOT isnan(SPY_open_sma_15_rets_10) AND SPY_open_sma_15_rets_15 IS NOT NULL AND NOT isnan(SPY_open_sma_15_rets_15) AND SPY_open_sma_15_rets_20 IS NOT NULL AND NOT isnan(SPY_open_sma_15_rets_20) AND SPY_open_sma_20_rets_3 IS NOT NULL AND NOT isnan(SPY_open_sma_20_rets_3) AND SPY_open_sma_20_rets_5 IS NOT NULL AND NOT isnan(SPY_open_sma_20_rets_5) AND SPY_open_sma_20_rets_10 IS NOT NULL AND NOT isnan(SPY_open_sma_20_rets_10) AND SPY_open_sma_20_rets_15 IS NOT NULL AND NOT isnan(SPY_open_sma_20_rets_15) AND SPY_open_sma_20_rets_20 IS NOT NULL AND NOT isnan(SPY_open_sma_20_rets_20)
),
long AS (
  SELECT symbol, date, label, feature, value
  FROM (UNPIVOT complete ON SPY_open, SPY_open_sma_3, SPY_open_sma_5, SPY_open_sma_10, SPY_open_sma_15, SPY_open_sma_20, SPY_open_sma_3_rets_3, SPY_open_sma_3_rets_5, SPY_open_sma_3_rets_10, SPY_open_sma_3_rets_15, SPY_open_sma_3_rets_20, SPY_open_sma_5_rets_3, SPY_open_sma_5_rets_5, SPY_open_sma_5_rets_10, SPY_open_sma_5_rets_15, SPY_open_sma_5_rets_20, SPY_open_sma_10_rets_3, SPY_open_sma_10_rets_5, SPY_open_sma_10_rets_10, SPY_open_sma_10_rets_15, SPY_open_sma_10_rets_20, SPY_open_sma_15_rets_3, SPY_open_sma_15_rets_5, SPY_open_sma_15_rets_10, SPY_open_sma_15_rets_15, SPY_open_sma_15_rets_20, SPY_open_sma_20_rets_3, SPY_open_sma_20_rets_5, SPY_open_sma_20_rets_10, SPY_open_sma_20_rets_15, SPY_open_sma_20_rets_20 INTO NAME feature VALUE value)
)
