WITH {{classified}},
backfill AS (
  SELECT year, date, symbol, open, high, low, close, volume
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date
                                     ORDER BY fetched_at DESC, fetch_id DESC, open, high, low, close, volume) AS rn
        FROM accepted WHERE job = 'backfill')
  WHERE rn = 1
)
SELECT year, date, symbol, open, high, low, close, volume FROM price_history
UNION ALL
SELECT p.* FROM backfill p
WHERE NOT EXISTS (SELECT 1 FROM price_history h WHERE h.symbol = p.symbol AND h.date = p.date)
