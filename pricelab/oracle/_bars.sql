bars AS (
  SELECT year, date, symbol, open, high, low, close, volume
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date
                                     ORDER BY open, high, low, close, volume, year <> year(date), year) AS rn
        FROM price_history)
  WHERE rn = 1
)
