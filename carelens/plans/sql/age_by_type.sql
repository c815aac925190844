SELECT age_group, appointment_type, count(*) AS count
FROM visits WHERE appointment_type IS NOT NULL GROUP BY 1, 2
