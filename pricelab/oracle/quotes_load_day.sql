WITH keys AS (SELECT CASE WHEN kind = 'fx' THEN symbol || '=X' ELSE symbol END AS k FROM instruments),
rows AS (
  SELECT q.* FROM quote_fetches q
  WHERE q.symbol IN (SELECT k FROM keys) AND q.date >= DATE '2021-03-15' AND q.date < DATE '2021-03-16'
    AND q.open IS NOT NULL AND q.high IS NOT NULL AND q.low IS NOT NULL AND q.close IS NOT NULL
    AND NOT isnan(q.open) AND NOT isnan(q.high) AND NOT isnan(q.low) AND NOT isnan(q.close)
    AND q.volume IS NOT NULL
)
SELECT CAST(year(date) AS INTEGER) AS year, date,
       CASE WHEN suffix(symbol, '=X') THEN left(symbol, length(symbol) - 2) ELSE symbol END AS symbol,
       open, high, low, close, volume
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date
                                   ORDER BY fetched_at DESC, fetch_id DESC, open, high, low, close, volume) AS rn
      FROM rows)
WHERE rn = 1
