WITH {{classified}}
SELECT year, date, symbol, open, high, low, close, volume FROM price_history
UNION ALL
SELECT p.* FROM picked p
WHERE NOT EXISTS (SELECT 1 FROM price_history h WHERE h.symbol = p.symbol AND h.date = p.date)
