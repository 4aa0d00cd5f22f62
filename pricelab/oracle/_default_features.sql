{{bars}},
joined AS (
  SELECT b.symbol, b.date, s.open AS SPY_open
  FROM bars b LEFT JOIN (SELECT date, open FROM bars WHERE symbol = 'SPY') s USING (date)
  WHERE b.symbol <> 'SPY'
),
averaged AS (
  SELECT *,
         avg(SPY_open) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS SPY_open_sma_3,
         avg(SPY_open) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS SPY_open_sma_5,
         avg(SPY_open) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS SPY_open_sma_10,
         avg(SPY_open) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) AS SPY_open_sma_15,
         avg(SPY_open) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS SPY_open_sma_20
  FROM joined
),
defaults AS (
SELECT symbol, date, SPY_open, SPY_open_sma_3, SPY_open_sma_5, SPY_open_sma_10, SPY_open_sma_15, SPY_open_sma_20, SPY_open_sma_3_rets_3, SPY_open_sma_3_rets_5, SPY_open_sma_3_rets_10, SPY_open_sma_3_rets_15, SPY_open_sma_3_rets_20, SPY_open_sma_5_rets_3, SPY_open_sma_5_rets_5, SPY_open_sma_5_rets_10, SPY_open_sma_5_rets_15, SPY_open_sma_5_rets_20, SPY_open_sma_10_rets_3, SPY_open_sma_10_rets_5, SPY_open_sma_10_rets_10, SPY_open_sma_10_rets_15, SPY_open_sma_10_rets_20, SPY_open_sma_15_rets_3, SPY_open_sma_15_rets_5, SPY_open_sma_15_rets_10, SPY_open_sma_15_rets_15, SPY_open_sma_15_rets_20, SPY_open_sma_20_rets_3, SPY_open_sma_20_rets_5, SPY_open_sma_20_rets_10, SPY_open_sma_20_rets_15, SPY_open_sma_20_rets_20
FROM (SELECT *,
         (SPY_open_sma_3 - lag(SPY_open_sma_3, 3) OVER (PARTITION BY symbol ORDER BY date)) / nullif(lag(SPY_open_sma_3, 3) OVER (PARTITION BY symbol ORDER BY date), 0) AS SPY_open_sma_3_rets_3,
         (SPY_open_sma_3 - lag(SPY_open_sma_3, 5) OVER (PARTITION BY symbol ORDER BY date)) / nullif(lag(SPY_open_sma_3, 5) OVER (PARTITION BY symbol ORDER BY date), 0) AS SPY_open_sma_3_rets_5,
         (SPY_open_sma_3 - lag(SPY_open_sma_3, 10) OVER (PARTITION BY symbol ORDER BY date)) / nullif(lag(SPY_open_sma_3, 10) OVER (PARTITION BY symbol ORDER BY date), 0) AS SPY_open_sma_3_rets_10,
         (SPY_open_sma_3 - lag(SPY_open_sma_3, 15) OVER (PARTITION BY symbol ORDER BY date)) / nullif(lag(SPY_open_sma_3, 15) OVER (PARTITION BY symbol ORDER BY date), 0) AS SPY_open_sma_3_rets_15,
         (SPY_open_sma_3 - lag(SPY_open_sma_3, 20) OVER (PARTITION BY symbol ORDER BY date)) / nullif(lag(SPY_open_sma_3, 20) OVER (PARTITION BY symbol ORDER BY date), 0) AS SPY_open_sma_3_rets_20,
         (SPY_open_sma_5 - lag(SPY_open_sma_5, 3) OVER (PARTITION BY symbol ORDER BY date)) / nullif(lag(SPY_open_sma_5, 3) OVER (PARTITION BY symbol ORDER BY date), 0) AS SPY_open_sma_5_rets_3,
         (SPY_open_sma_5 - lag(SPY_open_sma_5, 5) OVER (PARTITION BY symbol ORDER BY date)) / nullif(lag(SPY_open_sma_5, 5) OVER (PARTITION BY symbol ORDER BY date), 0) AS SPY_open_sma_5_rets_5,
         (SPY_open_sma_5 - lag(SPY_open_sma_5, 10) OVER (PARTITION BY symbol ORDER BY date)) / nullif(lag(SPY_open_sma_5, 10) OVER (PARTITION BY symbol ORDER BY date), 0) AS SPY_open_sma_5_rets_10,
         (SPY_open_sma_5 - lag(SPY_open_sma_5, 15) OVER (PARTITION BY symbol ORDER BY date)) / nullif(lag(SPY_open_sma_5, 15) OVER (PARTITION BY symbol ORDER BY date), 0) AS SPY_open_sma_5_rets_15,
         (SPY_open_sma_5 - lag(SPY_open_sma_5, 20) OVER (PARTITION BY symbol ORDER BY date)) / nullif(lag(SPY_open_sma_5, 20) OVER (PARTITION BY symbol ORDER BY date), 0) AS SPY_open_sma_5_rets_20,
         (SPY_open_sma_10 - lag(SPY_open_sma_10, 3) OVER (PARTITION BY symbol ORDER BY date)) / nullif(lag(SPY_open_sma_10, 3) OVER (PARTITION BY symbol ORDER BY date), 0) AS SPY_open_sma_10_rets_3,
         (SPY_open_sma_10 - lag(SPY_open_sma_10, 5) OVER (PARTITION BY symbol ORDER BY date)) / nullif(lag(SPY_open_sma_10, 5) OVER (PARTITION BY symbol ORDER BY date), 0) AS SPY_open_sma_10_rets_5,
         (SPY_open_sma_10 - lag(SPY_open_sma_10, 10) OVER (PARTITION BY symbol ORDER BY date)) / nullif(lag(SPY_open_sma_10, 10) OVER (PARTITION BY symbol ORDER BY date), 0) AS SPY_open_sma_10_rets_10,
         (SPY_open_sma_10 - lag(SPY_open_sma_10, 15) OVER (PARTITION BY symbol ORDER BY date)) / nullif(lag(SPY_open_sma_10, 15) OVER (PARTITION BY symbol ORDER BY date), 0) AS SPY_open_sma_10_rets_15,
         (SPY_open_sma_10 - lag(SPY_open_sma_10, 20) OVER (PARTITION BY symbol ORDER BY date)) / nullif(lag(SPY_open_sma_10, 20) OVER (PARTITION BY symbol ORDER BY date), 0) AS SPY_open_sma_10_rets_20,
         (SPY_open_sma_15 - lag(SPY_open_sma_15, 3) OVER (PARTITION BY symbol ORDER BY date)) / nullif(lag(SPY_open_sma_15, 3) OVER (PARTITION BY symbol ORDER BY date), 0) AS SPY_open_sma_15_rets_3,
         (SPY_open_sma_15 - lag(SPY_open_sma_15, 5) OVER (PARTITION BY symbol ORDER BY date)) / nullif(lag(SPY_open_sma_15, 5) OVER (PARTITION BY symbol ORDER BY date), 0) AS SPY_open_sma_15_rets_5,
         (SPY_open_sma_15 - lag(SPY_open_sma_15, 10) OVER (PARTITION BY symbol ORDER BY date)) / nullif(lag(SPY_open_sma_15, 10) OVER (PARTITION BY symbol ORDER BY date), 0) AS SPY_open_sma_15_rets_10,
         (SPY_open_sma_15 - lag(SPY_open_sma_15, 15) OVER (PARTITION BY symbol ORDER BY date)) / nullif(lag(SPY_open_sma_15, 15) OVER (PARTITION BY symbol ORDER BY date), 0) AS SPY_open_sma_15_rets_15,
         (SPY_open_sma_15 - lag(SPY_open_sma_15, 20) OVER (PARTITION BY symbol ORDER BY date)) / nullif(lag(SPY_open_sma_15, 20) OVER (PARTITION BY symbol ORDER BY date), 0) AS SPY_open_sma_15_rets_20,
         (SPY_open_sma_20 - lag(SPY_open_sma_20, 3) OVER (PARTITION BY symbol ORDER BY date)) / nullif(lag(SPY_open_sma_20, 3) OVER (PARTITION BY symbol ORDER BY date), 0) AS SPY_open_sma_20_rets_3,
         (SPY_open_sma_20 - lag(SPY_open_sma_20, 5) OVER (PARTITION BY symbol ORDER BY date)) / nullif(lag(SPY_open_sma_20, 5) OVER (PARTITION BY symbol ORDER BY date), 0) AS SPY_open_sma_20_rets_5,
         (SPY_open_sma_20 - lag(SPY_open_sma_20, 10) OVER (PARTITION BY symbol ORDER BY date)) / nullif(lag(SPY_open_sma_20, 10) OVER (PARTITION BY symbol ORDER BY date), 0) AS SPY_open_sma_20_rets_10,
         (SPY_open_sma_20 - lag(SPY_open_sma_20, 15) OVER (PARTITION BY symbol ORDER BY date)) / nullif(lag(SPY_open_sma_20, 15) OVER (PARTITION BY symbol ORDER BY date), 0) AS SPY_open_sma_20_rets_15,
         (SPY_open_sma_20 - lag(SPY_open_sma_20, 20) OVER (PARTITION BY symbol ORDER BY date)) / nullif(lag(SPY_open_sma_20, 20) OVER (PARTITION BY symbol ORDER BY date), 0) AS SPY_open_sma_20_rets_20
  FROM averaged)
)
