WITH {{bars}},
ranged AS (SELECT * FROM bars WHERE date >= DATE '2008-01-01' AND date < DATE '2023-01-01'),
ahead AS (
  SELECT *, lead(open, 14) OVER (PARTITION BY symbol ORDER BY date) AS nxt,
         count(*) OVER (PARTITION BY symbol) - row_number() OVER (PARTITION BY symbol ORDER BY date) AS rows_after
  FROM ranged
)
SELECT year, date, symbol, open, high, low, close, volume,
       CASE WHEN nxt > open THEN 1.0 ELSE 0.0 END AS label
FROM ahead WHERE rows_after >= 14
