WITH {{bars}}
SELECT * FROM bars
