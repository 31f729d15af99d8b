SELECT
    (year(d) * 10000 + month(d) * 100 + day(d))::INT AS date_sk, d::DATE AS calendar_date,
    year(d)::INT AS year, quarter(d)::INT AS quarter, month(d)::INT AS month, monthname(d) AS month_name,
    day(d)::INT AS day, (dayofweek(d) + 1)::INT AS day_of_week, dayname(d) AS day_name,
    isodow(d) > 5 AS is_weekend
FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS days(d)
