SELECT symbol, kind, CASE WHEN kind = 'fx' THEN symbol || '=X' ELSE symbol END AS vendor_symbol FROM instruments
