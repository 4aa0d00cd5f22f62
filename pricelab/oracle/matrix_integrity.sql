WITH spy AS (SELECT date, count(*) AS m FROM price_history WHERE symbol = 'SPY' GROUP BY date)
SELECT p.symbol, count(*) AS base_rows, sum(coalesce(s.m, 1)) AS joined_rows,
       count(*) = sum(coalesce(s.m, 1)) AND count(*) > 0 AS ok
FROM price_history p LEFT JOIN spy s USING (date)
WHERE p.symbol <> 'SPY'
GROUP BY p.symbol
