SELECT date_key, year(date_key) AS year, quarter(date_key) AS quarter, month(date_key) AS month,
    monthname(date_key) AS month_name, day(date_key) AS day, dayname(date_key) AS day_name,
    isodow(date_key) > 5 AS is_weekend
FROM (
    SELECT range::DATE AS date_key
    FROM range(DATE '2020-01-01', DATE '2027-01-01', INTERVAL 1 DAY)
)
