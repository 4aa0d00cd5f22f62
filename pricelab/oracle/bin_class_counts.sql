WITH {{binned}}
SELECT symbol, feature, bin, count(*) FILTER (WHERE label = 0.0) AS bi, count(*) FILTER (WHERE label = 1.0) AS gi
FROM binned GROUP BY ALL
HAVING count(*) FILTER (WHERE label = 0.0) > 0 AND count(*) FILTER (WHERE label = 1.0) > 0
