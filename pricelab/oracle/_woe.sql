{{binned}},
per_bin AS (
  SELECT symbol, feature, bin, min(value) AS min, max(value) AS max, count(*) AS size,
         count(*) FILTER (WHERE label = 0.0) AS bi, count(*) FILTER (WHERE label = 1.0) AS gi
  FROM binned GROUP BY ALL
),
totals AS (SELECT symbol, feature, sum(bi) AS b, sum(gi) AS g FROM per_bin GROUP BY ALL),
woe AS (
  SELECT p.symbol, p.feature, p.bin, p.min, p.max, p.size, p.bi, p.gi,
         CAST(t.b AS BIGINT) AS b, CAST(t.g AS BIGINT) AS g,
         ln((p.bi / p.gi) / (t.b / t.g)) AS woe,
         CASE WHEN t.g // t.b > 0 THEN ln((p.bi / p.gi) / (t.g // t.b)) END AS woe_compat
  FROM per_bin p JOIN totals t USING (symbol, feature)
  WHERE p.bi > 0 AND p.gi > 0
),
fit AS (
  SELECT symbol, feature, count(*) AS n,
         CASE WHEN count(DISTINCT bin) >= 2 THEN regr_slope(woe, bin) END AS slope,
         CASE WHEN count(DISTINCT bin) >= 2 THEN regr_intercept(woe, bin) END AS intercept,
         CASE WHEN count(DISTINCT bin) >= 2 AND min(woe) < max(woe) THEN pow(corr(woe, bin), 2) END AS r2
  FROM woe GROUP BY ALL
),
fitted AS (
  SELECT f.symbol, f.feature, f.slope, f.intercept, f.r2,
         CASE WHEN f.slope IS NOT NULL THEN avg(pow(w.woe - (f.intercept + f.slope * w.bin), 2)) END AS mse, f.n
  FROM fit f JOIN woe w USING (symbol, feature)
  GROUP BY f.symbol, f.feature, f.slope, f.intercept, f.r2, f.n
)
