SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(isodow(date) AS INTEGER) AS weekday,
       CAST(date + INTERVAL 1 DAY AS DATE) AS next_day, CAST(date - INTERVAL 1 DAY AS DATE) AS previous_day,
       strftime(date, '%Y%m%d') AS date_key
FROM (SELECT DISTINCT date FROM price_history)
