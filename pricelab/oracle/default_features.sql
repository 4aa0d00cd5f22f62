WITH {{default_features}}
SELECT * FROM defaults
