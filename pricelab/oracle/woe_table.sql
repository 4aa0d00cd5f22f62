WITH {{woe}}
SELECT * FROM woe
