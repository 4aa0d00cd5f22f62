WITH {{split_rows}}
SELECT spec_id, split, date, label, feature, value FROM split_long
