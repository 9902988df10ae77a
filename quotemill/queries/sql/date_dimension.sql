-- The days of 2011 to 2019.
SELECT d::DATE AS calendar_date,
    year(d)::INT AS year, quarter(d)::INT AS quarter, month(d)::INT AS month,
    strftime(d, '%b') AS month_name, day(d)::INT AS day_of_month,
    dayofweek(d)::INT AS day_of_week, strftime(d, '%a') AS day_name, week(d)::INT AS week_of_year,
    year(d) || '-Q' || quarter(d) AS year_quarter, strftime(d, '%Y-%m') AS year_month,
    isodow(d) <= 5 AS is_weekday,
    month(d + INTERVAL 1 DAY) <> month(d) AS is_month_end,
    quarter(d + INTERVAL 1 DAY) <> quarter(d) AS is_quarter_end
FROM range(DATE '2011-01-01', DATE '2020-01-01', INTERVAL 1 DAY) AS span(d)
