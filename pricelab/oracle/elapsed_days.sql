SELECT fetch_id, range_start,
       CAST(trunc((epoch_us(requested_at) - epoch_us(CAST(range_start AS TIMESTAMP))) / 86400000000.0) AS BIGINT) AS lag_days
FROM (SELECT *, coalesce(start_date, make_date(backfill_year, 1, 1)) AS range_start FROM fetch_requests)
WHERE range_start IS NOT NULL
