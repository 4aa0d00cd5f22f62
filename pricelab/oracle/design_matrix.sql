WITH {{matrix}}
SELECT * FROM matrix
