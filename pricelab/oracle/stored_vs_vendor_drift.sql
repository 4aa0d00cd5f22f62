WITH {{bars}},
{{classified}},
pairs AS (
  SELECT b.symbol, b.date, 'open' AS field, CAST(b.open AS DOUBLE) AS stored, CAST(p.open AS DOUBLE) AS vendor
  FROM bars b JOIN picked p USING (symbol, date)
  UNION ALL
  SELECT b.symbol, b.date, 'high' AS field, CAST(b.high AS DOUBLE) AS stored, CAST(p.high AS DOUBLE) AS vendor
  FROM bars b JOIN picked p USING (symbol, date)
  UNION ALL
  SELECT b.symbol, b.date, 'low' AS field, CAST(b.low AS DOUBLE) AS stored, CAST(p.low AS DOUBLE) AS vendor
  FROM bars b JOIN picked p USING (symbol, date)
  UNION ALL
  SELECT b.symbol, b.date, 'close' AS field, CAST(b.close AS DOUBLE) AS stored, CAST(p.close AS DOUBLE) AS vendor
  FROM bars b JOIN picked p USING (symbol, date)
  UNION ALL
  SELECT b.symbol, b.date, 'volume' AS field, CAST(b.volume AS DOUBLE) AS stored, CAST(p.volume AS DOUBLE) AS vendor
  FROM bars b JOIN picked p USING (symbol, date)
)
SELECT symbol, date, field, stored, vendor FROM pairs WHERE stored IS DISTINCT FROM vendor
