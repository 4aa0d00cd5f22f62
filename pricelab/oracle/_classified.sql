{{batches}},
classified AS (
  SELECT q.*,
         CASE
           WHEN b.fetch_id IS NULL OR coalesce(b.reason, 'no_symbols') <> 'no_symbols' THEN 'bad_batch'
           WHEN NOT (q.date >= b.lo AND q.date < b.hi) THEN 'out_of_range'
           WHEN q.open IS NULL OR q.high IS NULL OR q.low IS NULL OR q.close IS NULL THEN 'missing_price'
           WHEN isnan(q.open) OR isnan(q.high) OR isnan(q.low) OR isnan(q.close) THEN 'nan_price'
           WHEN q.volume IS NULL THEN 'missing_volume'
         END AS reason,
         b.job
  FROM quote_fetches q LEFT JOIN batches b USING (fetch_id)
),
accepted AS (
  SELECT fetch_id, fetched_at, CAST(year(date) AS INTEGER) AS year, date,
         CASE WHEN suffix(symbol, '=X') THEN left(symbol, length(symbol) - 2) ELSE symbol END AS symbol,
         open, high, low, close, volume, job
  FROM classified WHERE reason IS NULL
),
picked AS (
  SELECT year, date, symbol, open, high, low, close, volume
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date
                                     ORDER BY fetched_at DESC, fetch_id DESC, open, high, low, close, volume) AS rn
        FROM accepted)
  WHERE rn = 1
)
