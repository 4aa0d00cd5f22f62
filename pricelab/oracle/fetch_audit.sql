WITH {{batches}},
counted AS (
  SELECT q.fetch_id, count(*) AS rows_returned,
         count(*) FILTER (WHERE b.reason IS NOT NULL OR NOT (q.date >= b.lo AND q.date < b.hi)) AS rows_out_of_range,
         count(*) FILTER (WHERE b.reason IS NULL AND q.date >= b.lo AND q.date < b.hi
                          AND (q.open IS NULL OR q.high IS NULL OR q.low IS NULL OR q.close IS NULL
                               OR isnan(q.open) OR isnan(q.high) OR isnan(q.low) OR isnan(q.close)
                               OR q.volume IS NULL)) AS rows_rejected
  FROM quote_fetches q JOIN batches b USING (fetch_id)
  GROUP BY q.fetch_id
),
names AS (
  SELECT DISTINCT fetch_id, name FROM (
    SELECT fetch_id, unnest(stocks) AS name FROM fetch_requests
    UNION ALL SELECT fetch_id, unnest(fx_pairs) AS name FROM fetch_requests)
),
missing AS (
  SELECT n.fetch_id, count(*) AS symbols_missing
  FROM names n
  WHERE NOT EXISTS (
    SELECT 1 FROM quote_fetches q, fetch_requests r
    WHERE q.fetch_id = n.fetch_id AND r.fetch_id = n.fetch_id
      AND ((list_contains(r.stocks, n.name) AND q.symbol = n.name)
           OR (list_contains(r.fx_pairs, n.name) AND q.symbol = n.name || '=X')))
  GROUP BY n.fetch_id
)
SELECT r.fetch_id, r.job, r.status, CAST(len(list_distinct(list_concat(r.stocks, r.fx_pairs))) AS BIGINT) AS symbols_requested,
       coalesce(c.rows_returned, 0) AS rows_returned, coalesce(c.rows_out_of_range, 0) AS rows_out_of_range,
       coalesce(c.rows_rejected, 0) AS rows_rejected, coalesce(m.symbols_missing, 0) AS symbols_missing
FROM fetch_requests r LEFT JOIN counted c USING (fetch_id) LEFT JOIN missing m USING (fetch_id)
