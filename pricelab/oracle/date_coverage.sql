SELECT symbol, min(date) AS min_date, max(date) AS max_date,
       min(date) <= DATE '2019-01-01' AND max(date) + INTERVAL 1 DAY >= DATE '2022-01-01' AS covered
FROM price_history GROUP BY symbol
