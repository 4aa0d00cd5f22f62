batches AS (
  SELECT fetch_id,
         CASE
           WHEN (start_date IS NULL) <> (end_date IS NULL) THEN 'partial_range'
           WHEN start_date IS NOT NULL AND end_date IS NOT NULL AND backfill_year IS NOT NULL THEN 'both_ranges'
           WHEN start_date IS NULL AND end_date IS NULL AND backfill_year IS NULL THEN 'no_range'
           WHEN start_date >= end_date THEN 'empty_range'
           WHEN len(stocks) = 0 AND len(fx_pairs) = 0 THEN 'no_symbols'
         END AS reason,
         coalesce(start_date, make_date(backfill_year, 1, 1)) AS lo,
         coalesce(end_date, make_date(backfill_year + 1, 1, 1)) AS hi,
         job
  FROM fetch_requests
)
