SELECT year, date, symbol, open, high, low, close, volume FROM price_history
WHERE date >= DATE '2020-01-01' AND date < DATE '2021-01-01'
