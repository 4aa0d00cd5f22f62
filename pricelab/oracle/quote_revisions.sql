WITH {{classified}}
SELECT symbol, date, count(*) AS deliveries,
       count(DISTINCT (open, high, low, close, volume)) AS versions,
       min(close) AS min_close, max(close) AS max_close
FROM accepted
GROUP BY symbol, date
HAVING count(DISTINCT (open, high, low, close, volume)) > 1
