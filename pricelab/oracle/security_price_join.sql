WITH {{bars}}
SELECT b.symbol, b.date, b.open, s.open AS SPY_open
FROM bars b LEFT JOIN (SELECT date, open FROM bars WHERE symbol = 'SPY') s USING (date)
WHERE b.symbol <> 'SPY'
