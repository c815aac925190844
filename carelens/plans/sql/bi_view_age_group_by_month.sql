SELECT year, month_num, age_group, count(*) AS appointments
FROM bi WHERE appointment_date IS NOT NULL GROUP BY year, month_num, age_group
