WITH {{bars}}, daily AS (
  SELECT *, unnest(['weekly', 'monthly']) AS "interval" FROM bars WHERE date IS NOT NULL
)
SELECT symbol, "interval",
       CAST(CASE WHEN "interval" = 'weekly' THEN date_trunc('week', date) ELSE date_trunc('month', date) END AS DATE) AS period_start,
       arg_min(open, date) AS open, max(CASE WHEN NOT isnan(high) THEN high END) AS high,
       min(CASE WHEN NOT isnan(low) THEN low END) AS low, arg_max(close, date) AS close,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars
FROM daily GROUP BY ALL
