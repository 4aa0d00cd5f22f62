SELECT DISTINCT symbol AS vendor_symbol,
       CASE WHEN suffix(symbol, '=X') THEN left(symbol, length(symbol) - 2) ELSE symbol END AS symbol
FROM quote_fetches
