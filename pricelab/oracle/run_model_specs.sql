WITH {{specs}}
SELECT spec_id, process, CASE WHEN reason IS NULL THEN 'done' ELSE 'invalid' END AS outcome, reason
FROM spec_reasons
