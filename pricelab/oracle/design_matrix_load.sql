WITH {{matrix}},
covered AS (
  SELECT symbol FROM matrix GROUP BY symbol
  HAVING min(date) <= DATE '2019-01-01' AND max(date) + INTERVAL 1 DAY >= DATE '2021-01-01'
)
SELECT * FROM matrix
WHERE symbol IN (SELECT symbol FROM covered) AND date >= DATE '2019-01-01' AND date < DATE '2021-01-01'
