WITH {{binned}}
SELECT symbol, feature, bin, min(value) AS min, max(value) AS max, count(*) AS size
FROM binned GROUP BY ALL
