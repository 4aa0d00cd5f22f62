WITH {{woe}}
SELECT g.symbol, g.feature, f.r2 AS rsquared
FROM (SELECT DISTINCT symbol, feature FROM binned) g LEFT JOIN fitted f USING (symbol, feature)
