WITH spans AS (SELECT symbol, min(date) AS lo, max(date) AS hi FROM price_history GROUP BY symbol),
days AS (
  SELECT symbol, CAST(d AS DATE) AS date
  FROM spans, range(lo + INTERVAL 1 DAY, hi, INTERVAL 1 DAY) t(d)
)
SELECT symbol, date FROM days
WHERE isodow(date) <= 5
  AND NOT EXISTS (SELECT 1 FROM price_history p WHERE p.symbol = days.symbol AND p.date = days.date)
