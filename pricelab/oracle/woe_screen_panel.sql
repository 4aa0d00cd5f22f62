WITH {{split_rows}},
train_long AS (SELECT spec_id, feature, date, value, label FROM split_long WHERE split = 'train'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY spec_id, feature ORDER BY value, date) - 1 AS i,
         count(*) OVER (PARTITION BY spec_id, feature) AS n
  FROM train_long
),
binned AS (
  SELECT spec_id, feature, label,
         CASE WHEN i < (n % 20) * (n // 20 + 1) THEN i // (n // 20 + 1) + 1
              ELSE (n % 20) + (i - (n % 20) * (n // 20 + 1)) // (n // 20) + 1 END AS bin
  FROM ranked
),
per_bin AS (
  SELECT spec_id, feature, bin, count(*) FILTER (WHERE label = 0.0) AS bi, count(*) FILTER (WHERE label = 1.0) AS gi
  FROM binned GROUP BY ALL
),
totals AS (SELECT spec_id, feature, sum(bi) AS b, sum(gi) AS g FROM per_bin GROUP BY ALL),
woe AS (
  SELECT p.spec_id, p.feature, p.bin, ln((p.bi / p.gi) / (t.b / t.g)) AS woe
  FROM per_bin p JOIN totals t USING (spec_id, feature) WHERE p.bi > 0 AND p.gi > 0
),
fit AS (
  SELECT spec_id, feature,
         CASE WHEN count(DISTINCT bin) >= 2 AND min(woe) < max(woe) THEN pow(corr(woe, bin), 2) END AS rsquared
  FROM woe GROUP BY ALL
)
SELECT g.spec_id, g.feature, f.rsquared
FROM (SELECT DISTINCT spec_id, feature FROM train_long) g LEFT JOIN fit f USING (spec_id, feature)
