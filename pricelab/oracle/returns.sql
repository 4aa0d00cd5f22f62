WITH {{bars}}
SELECT symbol, date,
       (open - lag(open, 3) OVER (PARTITION BY symbol ORDER BY date)) / nullif(lag(open, 3) OVER (PARTITION BY symbol ORDER BY date), 0) AS open_rets_3,
       (open - lag(open, 5) OVER (PARTITION BY symbol ORDER BY date)) / nullif(lag(open, 5) OVER (PARTITION BY symbol ORDER BY date), 0) AS open_rets_5,
       (open - lag(open, 10) OVER (PARTITION BY symbol ORDER BY date)) / nullif(lag(open, 10) OVER (PARTITION BY symbol ORDER BY date), 0) AS open_rets_10,
       (open - lag(open, 15) OVER (PARTITION BY symbol ORDER BY date)) / nullif(lag(open, 15) OVER (PARTITION BY symbol ORDER BY date), 0) AS open_rets_15,
       (open - lag(open, 20) OVER (PARTITION BY symbol ORDER BY date)) / nullif(lag(open, 20) OVER (PARTITION BY symbol ORDER BY date), 0) AS open_rets_20
FROM bars
