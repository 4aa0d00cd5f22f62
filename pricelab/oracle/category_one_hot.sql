WITH counts AS (SELECT currency AS value, count(*) AS n FROM instruments WHERE currency IS NOT NULL GROUP BY 1),
idx AS (
  SELECT value, row_number() OVER (ORDER BY n DESC, value) - 1 AS idx FROM counts
  UNION ALL SELECT NULL, (SELECT count(*) FROM counts)
)
SELECT value, list_transform(range((SELECT count(*) FROM counts)), lambda i: CASE WHEN i = idx THEN 1.0 ELSE 0.0 END) AS vector
FROM idx
