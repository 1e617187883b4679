-- Calendar 2000-01-01 to 2030-12-31 with United States holidays.
WITH d AS (SELECT CAST(g AS DATE) AS full_date FROM generate_series(DATE '2000-01-01', DATE '2030-12-31', INTERVAL 1 DAY) t(g))
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
  CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
  CAST(month(full_date) AS INTEGER) AS month, monthname(full_date) AS month_name,
  CAST(weekofyear(full_date) AS INTEGER) AS week, CAST(day(full_date) AS INTEGER) AS day_of_month,
  CAST(isodow(full_date) AS INTEGER) AS day_of_week, dayname(full_date) AS day_name,
  isodow(full_date) >= 6 AS is_weekend,
  EXISTS (SELECT 1 FROM holiday_calendar h WHERE h.holiday_date = d.full_date AND h.country = 'United States') AS is_holiday
FROM d
