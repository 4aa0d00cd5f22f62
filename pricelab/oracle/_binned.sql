{{long}},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, feature ORDER BY value, date) - 1 AS i,
         count(*) OVER (PARTITION BY symbol, feature) AS n
  FROM long
),
binned AS (
  SELECT symbol, feature, date, value, label,
         CAST(CASE WHEN i < (n % 20) * (n // 20 + 1) THEN i // (n // 20 + 1) + 1
                   ELSE (n % 20) + (i - (n % 20) * (n // 20 + 1)) // (n // 20) + 1 END AS INTEGER) AS bin
  FROM ranked
)
