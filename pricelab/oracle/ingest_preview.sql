WITH {{classified}}
SELECT p.* FROM picked p
WHERE NOT EXISTS (SELECT 1 FROM price_history h WHERE h.symbol = p.symbol AND h.date = p.date)
ORDER BY symbol, date
LIMIT 2000
