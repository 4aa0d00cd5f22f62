WITH {{batches}}
SELECT fetch_id, reason FROM batches WHERE reason IS NOT NULL
