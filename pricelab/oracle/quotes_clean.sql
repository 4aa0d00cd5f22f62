SELECT CAST(year(date) AS INTEGER) AS year, date, symbol, open, high, low, close, volume
FROM quote_fetches
WHERE date IS NOT NULL AND volume IS NOT NULL
  AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close)
