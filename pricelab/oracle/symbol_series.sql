SELECT date, open AS SPY_open FROM price_history
WHERE symbol = 'SPY' AND date >= DATE '2015-01-01' AND date < DATE '2020-01-01'
