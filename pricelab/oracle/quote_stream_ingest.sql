WITH {{classified}}
SELECT * FROM picked
