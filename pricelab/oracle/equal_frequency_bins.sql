WITH {{binned}}
SELECT symbol, feature, date, value, bin FROM binned
