WITH {{bars}}
SELECT symbol, date,
       avg(open) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS open_sma_3,
       avg(open) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS open_sma_5,
       avg(open) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS open_sma_10,
       avg(open) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) AS open_sma_15,
       avg(open) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS open_sma_20
FROM bars
