{{bars}},
{{specs}},
ranges AS (
  SELECT spec_id, 'train' AS split, target, security, train_from AS lo, train_to AS hi, coalesce(horizon, 14) AS h
  FROM valid WHERE process = 'EVALUATE'
  UNION ALL
  SELECT spec_id, 'test', target, security, test_from, test_to, coalesce(horizon, 14)
  FROM valid WHERE process = 'EVALUATE'
),
split_bars AS (
  SELECT r.spec_id, r.split, r.security, r.h, b.date, b.open, s.open AS x,
         row_number() OVER (PARTITION BY r.spec_id, r.split ORDER BY b.date) AS rn
  FROM ranges r
  JOIN bars b ON b.symbol = r.target AND b.date >= r.lo AND b.date < r.hi
  LEFT JOIN bars s ON s.symbol = r.security AND s.date = b.date
),
averaged AS (
  SELECT *, x AS g_open,
         avg(x) OVER (PARTITION BY spec_id, split ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS g_open_sma_3,
         avg(x) OVER (PARTITION BY spec_id, split ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS g_open_sma_5,
         avg(x) OVER (PARTITION BY spec_id, split ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS g_open_sma_10,
         avg(x) OVER (PARTITION BY spec_id, split ORDER BY date ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) AS g_open_sma_15,
         avg(x) OVER (PARTITION BY spec_id, split ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS g_open_sma_20
  FROM split_bars
),
featured AS (
  SELECT *,
         (g_open_sma_3 - lag(g_open_sma_3, 3) OVER (PARTITION BY spec_id, split ORDER BY date)) / nullif(lag(g_open_sma_3, 3) OVER (PARTITION BY spec_id, split ORDER BY date), 0) AS g_open_sma_3_rets_3,
         (g_open_sma_3 - lag(g_open_sma_3, 5) OVER (PARTITION BY spec_id, split ORDER BY date)) / nullif(lag(g_open_sma_3, 5) OVER (PARTITION BY spec_id, split ORDER BY date), 0) AS g_open_sma_3_rets_5,
         (g_open_sma_3 - lag(g_open_sma_3, 10) OVER (PARTITION BY spec_id, split ORDER BY date)) / nullif(lag(g_open_sma_3, 10) OVER (PARTITION BY spec_id, split ORDER BY date), 0) AS g_open_sma_3_rets_10,
         (g_open_sma_3 - lag(g_open_sma_3, 15) OVER (PARTITION BY spec_id, split ORDER BY date)) / nullif(lag(g_open_sma_3, 15) OVER (PARTITION BY spec_id, split ORDER BY date), 0) AS g_open_sma_3_rets_15,
         (g_open_sma_3 - lag(g_open_sma_3, 20) OVER (PARTITION BY spec_id, split ORDER BY date)) / nullif(lag(g_open_sma_3, 20) OVER (PARTITION BY spec_id, split ORDER BY date), 0) AS g_open_sma_3_rets_20,
         (g_open_sma_5 - lag(g_open_sma_5, 3) OVER (PARTITION BY spec_id, split ORDER BY date)) / nullif(lag(g_open_sma_5, 3) OVER (PARTITION BY spec_id, split ORDER BY date), 0) AS g_open_sma_5_rets_3,
         (g_open_sma_5 - lag(g_open_sma_5, 5) OVER (PARTITION BY spec_id, split ORDER BY date)) / nullif(lag(g_open_sma_5, 5) OVER (PARTITION BY spec_id, split ORDER BY date), 0) AS g_open_sma_5_rets_5,
         (g_open_sma_5 - lag(g_open_sma_5, 10) OVER (PARTITION BY spec_id, split ORDER BY date)) / nullif(lag(g_open_sma_5, 10) OVER (PARTITION BY spec_id, split ORDER BY date), 0) AS g_open_sma_5_rets_10,
         (g_open_sma_5 - lag(g_open_sma_5, 15) OVER (PARTITION BY spec_id, split ORDER BY date)) / nullif(lag(g_open_sma_5, 15) OVER (PARTITION BY spec_id, split ORDER BY date), 0) AS g_open_sma_5_rets_15,
         (g_open_sma_5 - lag(g_open_sma_5, 20) OVER (PARTITION BY spec_id, split ORDER BY date)) / nullif(lag(g_open_sma_5, 20) OVER (PARTITION BY spec_id, split ORDER BY date), 0) AS g_open_sma_5_rets_20,
         (g_open_sma_10 - lag(g_open_sma_10, 3) OVER (PARTITION BY spec_id, split ORDER BY date)) / nullif(lag(g_open_sma_10, 3) OVER (PARTITION BY spec_id, split ORDER BY date), 0) AS g_open_sma_10_rets_3,
         (g_open_sma_10 - lag(g_open_sma_10, 5) OVER (PARTITION BY spec_id, split ORDER BY date)) / nullif(lag(g_open_sma_10, 5) OVER (PARTITION BY spec_id, split ORDER BY date), 0) AS g_open_sma_10_rets_5,
         (g_open_sma_10 - lag(g_open_sma_10, 10) OVER (PARTITION BY spec_id, split ORDER BY date)) / nullif(lag(g_open_sma_10, 10) OVER (PARTITION BY spec_id, split ORDER BY date), 0) AS g_open_sma_10_rets_10,
         (g_open_sma_10 - lag(g_open_sma_10, 15) OVER (PARTITION BY spec_id, split ORDER BY date)) / nullif(lag(g_open_sma_10, 15) OVER (PARTITION BY spec_id, split ORDER BY date), 0) AS g_open_sma_10_rets_15,
         (g_open_sma_10 - lag(g_open_sma_10, 20) OVER (PARTITION BY spec_id, split ORDER BY date)) / nullif(lag(g_open_sma_10, 20) OVER (PARTITION BY spec_id, split ORDER BY date), 0) AS g_open_sma_10_rets_20,
         (g_open_sma_15 - lag(g_open_sma_15, 3) OVER (PARTITION BY spec_id, split ORDER BY date)) / nullif(lag(g_open_sma_15, 3) OVER (PARTITION BY spec_id, split ORDER BY date), 0) AS g_open_sma_15_rets_3,
         (g_open_sma_15 - lag(g_open_sma_15, 5) OVER (PARTITION BY spec_id, split ORDER BY date)) / nullif(lag(g_open_sma_15, 5) OVER (PARTITION BY spec_id, split ORDER BY date), 0) AS g_open_sma_15_rets_5,
         (g_open_sma_15 - lag(g_open_sma_15, 10) OVER (PARTITION BY spec_id, split ORDER BY date)) / nullif(lag(g_open_sma_15, 10) OVER (PARTITION BY spec_id, split ORDER BY date), 0) AS g_open_sma_15_rets_10,
         (g_open_sma_15 - lag(g_open_sma_15, 15) OVER (PARTITION BY spec_id, split ORDER BY date)) / nullif(lag(g_open_sma_15, 15) OVER (PARTITION BY spec_id, split ORDER BY date), 0) AS g_open_sma_15_rets_15,
         (g_open_sma_15 - lag(g_open_sma_15, 20) OVER (PARTITION BY spec_id, split ORDER BY date)) / nullif(lag(g_open_sma_15, 20) OVER (PARTITION BY spec_id, split ORDER BY date), 0) AS g_open_sma_15_rets_20,
         (g_open_sma_20 - lag(g_open_sma_20, 3) OVER (PARTITION BY spec_id, split ORDER BY date)) / nullif(lag(g_open_sma_20, 3) OVER (PARTITION BY spec_id, split ORDER BY date), 0) AS g_open_sma_20_rets_3,
         (g_open_sma_20 - lag(g_open_sma_20, 5) OVER (PARTITION BY spec_id, split ORDER BY date)) / nullif(lag(g_open_sma_20, 5) OVER (PARTITION BY spec_id, split ORDER BY date), 0) AS g_open_sma_20_rets_5,
         (g_open_sma_20 - lag(g_open_sma_20, 10) OVER (PARTITION BY spec_id, split ORDER BY date)) / nullif(lag(g_open_sma_20, 10) OVER (PARTITION BY spec_id, split ORDER BY date), 0) AS g_open_sma_20_rets_10,
         (g_open_sma_20 - lag(g_open_sma_20, 15) OVER (PARTITION BY spec_id, split ORDER BY date)) / nullif(lag(g_open_sma_20, 15) OVER (PARTITION BY spec_id, split ORDER BY date), 0) AS g_open_sma_20_rets_15,
         (g_open_sma_20 - lag(g_open_sma_20, 20) OVER (PARTITION BY spec_id, split ORDER BY date)) / nullif(lag(g_open_sma_20, 20) OVER (PARTITION BY spec_id, split ORDER BY date), 0) AS g_open_sma_20_rets_20
  FROM averaged
),
split_rows AS (
  SELECT f.*, CASE WHEN n.open > f.open THEN 1.0 ELSE 0.0 END AS label
  FROM featured f
  JOIN split_bars n ON n.spec_id = f.spec_id AND n.split = f.split AND n.rn = f.rn + f.h
),
complete_split_rows AS (
  SELECT * FROM split_rows WHERE g_open IS NOT NULL AND NOT isnan(g_open) AND g_open_sma_3 IS NOT NULL AND NOT isnan(g_open_sma_3) AND g_open_sma_5 IS NOT NULL AND NOT isnan(g_open_sma_5) AND g_open_sma_10 IS NOT NULL AND NOT isnan(g_open_sma_10) AND g_open_sma_15 IS NOT NULL AND NOT isnan(g_open_sma_15) AND g_open_sma_20 IS NOT NULL AND NOT isnan(g_open_sma_20) AND g_open_sma_3_rets_3 IS NOT NULL AND NOT isnan(g_open_sma_3_rets_3) AND g_open_sma_3_rets_5 IS NOT NULL AND NOT isnan(g_open_sma_3_rets_5) AND g_open_sma_3_rets_10 IS NOT NULL AND NOT isnan(g_open_sma_3_rets_10) AND g_open_sma_3_rets_15 IS NOT NULL AND NOT isnan(g_open_sma_3_rets_15) AND g_open_sma_3_rets_20 IS NOT NULL AND NOT isnan(g_open_sma_3_rets_20) AND g_open_sma_5_rets_3 IS NOT NULL AND NOT isnan(g_open_sma_5_rets_3) AND g_open_sma_5_rets_5 IS NOT NULL AND NOT isnan(g_open_sma_5_rets_5) AND g_open_sma_5_rets_10 IS NOT NULL AND NOT isnan(g_open_sma_5_rets_10) AND g_open_sma_5_rets_15 IS NOT NULL AND NOT isnan(g_open_sma_5_rets_15) AND g_open_sma_5_rets_20 IS NOT NULL AND NOT isnan(g_open_sma_5_rets_20) AND g_open_sma_10_rets_3 IS NOT NULL AND NOT isnan(g_open_sma_10_rets_3) AND g_open_sma_10_rets_5 IS NOT NULL AND NOT isnan(g_open_sma_10_rets_5) AND g_open_sma_10_rets_10 IS NOT NULL AND NOT isnan(g_open_sma_10_rets_10) AND g_open_sma_10_rets_15 IS NOT NULL AND NOT isnan(g_open_sma_10_rets_15) AND g_open_sma_10_rets_20 IS NOT NULL AND NOT isnan(g_open_sma_10_rets_20) AND g_open_sma_15_rets_3 IS NOT NULL AND NOT isnan(g_open_sma_15_rets_3) AND g_open_sma_15_rets_5 IS NOT NULL AND NOT isnan(g_open_sma_15_rets_5) AND g_open_sma_15_rets_10 IS NOT NULL AND NOT isnan(g_open_sma_15_rets_10) AND g_open_sma_15_rets_15 IS NOT NULL AND NOT isnan(g_open_sma_15_rets_15) AND g_open_sma_15_rets_20 IS NOT NULL AND NOT isnan(g_open_sma_15_rets_20) AND g_open_sma_20_rets_3 IS NOT NULL AND NOT isnan(g_open_sma_20_rets_3) AND g_open_sma_20_rets_5 IS NOT NULL AND NOT isnan(g_open_sma_20_rets_5) AND g_open_sma_20_rets_10 IS NOT NULL AND NOT isnan(g_open_sma_20_rets_10) AND g_open_sma_20_rets_15 IS NOT NULL AND NOT isnan(g_open_sma_20_rets_15) AND g_open_sma_20_rets_20 IS NOT NULL AND NOT isnan(g_open_sma_20_rets_20)
),
split_long AS (
  SELECT spec_id, split, date, label, security || substr(g, 2) AS feature, value
  FROM (UNPIVOT complete_split_rows ON g_open, g_open_sma_3, g_open_sma_5, g_open_sma_10, g_open_sma_15, g_open_sma_20, g_open_sma_3_rets_3, g_open_sma_3_rets_5, g_open_sma_3_rets_10, g_open_sma_3_rets_15, g_open_sma_3_rets_20, g_open_sma_5_rets_3, g_open_sma_5_rets_5, g_open_sma_5_rets_10, g_open_sma_5_rets_15, g_open_sma_5_rets_20, g_open_sma_10_rets_3, g_open_sma_10_rets_5, g_open_sma_10_rets_10, g_open_sma_10_rets_15, g_open_sma_10_rets_20, g_open_sma_15_rets_3, g_open_sma_15_rets_5, g_open_sma_15_rets_10, g_open_sma_15_rets_15, g_open_sma_15_rets_20, g_open_sma_20_rets_3, g_open_sma_20_rets_5, g_open_sma_20_rets_10, g_open_sma_20_rets_15, g_open_sma_20_rets_20 INTO NAME g VALUE value)
)
