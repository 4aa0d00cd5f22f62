WITH {{bars}},
numbered AS (
  SELECT symbol, date, open, row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn FROM bars
),
ahead AS (
  SELECT a.symbol, 5 AS horizon, CASE WHEN b.open > a.open THEN 1 ELSE 0 END AS up
  FROM numbered a JOIN numbered b ON b.symbol = a.symbol AND b.rn = a.rn + 5
  UNION ALL
  SELECT a.symbol, 10 AS horizon, CASE WHEN b.open > a.open THEN 1 ELSE 0 END AS up
  FROM numbered a JOIN numbered b ON b.symbol = a.symbol AND b.rn = a.rn + 10
  UNION ALL
  SELECT a.symbol, 14 AS horizon, CASE WHEN b.open > a.open THEN 1 ELSE 0 END AS up
  FROM numbered a JOIN numbered b ON b.symbol = a.symbol AND b.rn = a.rn + 14
  UNION ALL
  SELECT a.symbol, 20 AS horizon, CASE WHEN b.open > a.open THEN 1 ELSE 0 END AS up
  FROM numbered a JOIN numbered b ON b.symbol = a.symbol AND b.rn = a.rn + 20
  UNION ALL
  SELECT a.symbol, 30 AS horizon, CASE WHEN b.open > a.open THEN 1 ELSE 0 END AS up
  FROM numbered a JOIN numbered b ON b.symbol = a.symbol AND b.rn = a.rn + 30
)
SELECT symbol, CAST(horizon AS INTEGER) AS horizon, count(*) AS n, CAST(sum(up) AS BIGINT) AS ups,
       sum(up) / count(*) AS up_rate
FROM ahead GROUP BY symbol, horizon
