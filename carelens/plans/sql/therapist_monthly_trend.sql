SELECT therapist_name, year, month_num, count(*) AS appointments,
       (count(*) FILTER (WHERE attended))::DOUBLE / count(*) AS attendance_rate,
       avg(satisfaction_score) AS avg_satisfaction
FROM visits WHERE therapist_name IS NOT NULL AND appointment_date IS NOT NULL
GROUP BY therapist_name, year, month_num
