WITH listed AS (
  SELECT DISTINCT symbol, coalesce(kind = 'fx', false) AS pair, listed_on, delisted_on FROM instruments
), days AS (
  SELECT symbol, pair, CAST(unnest(generate_series(listed_on, least((SELECT max(date) FROM price_history), delisted_on - 1), INTERVAL 1 DAY)) AS DATE) AS date
  FROM listed
), due AS (
  SELECT DISTINCT * FROM days
  WHERE CASE WHEN pair THEN isodow(date) < 6
             ELSE date IN (SELECT date FROM price_history WHERE symbol IN (SELECT symbol FROM listed WHERE NOT pair)) END
), found AS (
  SELECT due.*, held.date IS NOT NULL AS held
  FROM due LEFT JOIN (SELECT DISTINCT symbol, date FROM price_history) held USING (symbol, date)
)
SELECT symbol, CAST(year(date) AS INTEGER) AS year, CASE WHEN pair THEN symbol || '=X' ELSE symbol END AS vendor_symbol,
       count(*) AS expected, count(*) FILTER (held) AS stored, count(*) FILTER (NOT held) AS missing
FROM found GROUP BY symbol, pair, year(date) HAVING count(*) FILTER (NOT held) > 0
