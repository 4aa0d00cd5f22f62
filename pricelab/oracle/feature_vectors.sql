WITH {{split_rows}}
SELECT l.spec_id, l.split, l.date, l.label, list(l.value ORDER BY s.ordinal) AS features
FROM split_long l JOIN selection s ON s.spec_id = l.spec_id AND s.feature = l.feature
GROUP BY l.spec_id, l.split, l.date, l.label
