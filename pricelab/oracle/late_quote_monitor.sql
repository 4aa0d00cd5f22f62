SELECT symbol, CAST(timezone('UTC', fetched_at) AS DATE) AS arrival_day, count(*) AS rows,
       CAST(max(CAST(timezone('UTC', fetched_at) AS DATE) - date) AS INTEGER) AS max_lag_days
FROM quote_fetches GROUP BY ALL
