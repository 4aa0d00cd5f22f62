SELECT year, date, symbol, open, high, low, close, volume FROM price_history
