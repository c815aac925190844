SELECT year, month_num, strftime(make_date(2000, month_num, 1), '%b') AS month_name, count(*) AS appointments
FROM visits WHERE appointment_date IS NOT NULL GROUP BY year, month_num
