WITH counts AS (SELECT currency AS value, count(*) AS n FROM instruments WHERE currency IS NOT NULL GROUP BY 1)
SELECT value, CAST(row_number() OVER (ORDER BY n DESC, value) - 1 AS INTEGER) AS idx FROM counts
UNION ALL
SELECT NULL, CAST((SELECT count(*) FROM counts) AS INTEGER)
