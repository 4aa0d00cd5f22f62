WITH {{matrix}}
SELECT symbol, year, SPY_open_sma_5_rets_5 > 0 AS trend_up, count(*) AS bars,
       count(*) FILTER (WHERE label = 1.0) AS ups,
       count(*) FILTER (WHERE label = 1.0) / count(*) AS up_rate
FROM matrix
WHERE SPY_open_sma_5_rets_5 IS NOT NULL
GROUP BY ALL
