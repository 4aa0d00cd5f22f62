WITH {{classified}}
SELECT fetch_id, fetched_at, symbol, date, reason FROM classified WHERE reason IS NOT NULL
