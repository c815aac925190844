SELECT d.department, d.day,
    count(*) FILTER (WHERE b.requested_day = d.day) AS requested,
    count(*) FILTER (WHERE b.appointment_date = d.day) AS due,
    count(*) FILTER (WHERE b.requested_day <= d.day AND b.appointment_date > d.day) AS waiting
FROM (
    SELECT department, appointment_date AS day FROM visits WHERE appointment_date IS NOT NULL AND wait_time_days >= 0
    UNION
    SELECT department, appointment_date - wait_time_days FROM visits WHERE appointment_date IS NOT NULL AND wait_time_days >= 0
) d
JOIN (
    SELECT department, appointment_date, appointment_date - wait_time_days AS requested_day
    FROM visits WHERE appointment_date IS NOT NULL AND wait_time_days >= 0
) b ON b.department IS NOT DISTINCT FROM d.department
GROUP BY ALL
