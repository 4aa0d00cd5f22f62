WITH {{specs}}
SELECT spec_id, reason FROM spec_reasons WHERE reason IS NOT NULL
