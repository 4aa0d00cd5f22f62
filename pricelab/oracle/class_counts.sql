WITH {{split_rows}}
SELECT spec_id, split, label, count(*) AS n FROM complete_split_rows GROUP BY ALL
