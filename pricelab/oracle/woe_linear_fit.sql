WITH {{woe}}
SELECT * FROM fitted
