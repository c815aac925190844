SELECT year, month_num, att AS attendance_rate, att < 0.8 AS below_threshold FROM (
    SELECT year, month_num, (count(*) FILTER (WHERE attended))::DOUBLE / count(*) AS att
    FROM visits WHERE appointment_date IS NOT NULL
    GROUP BY year, month_num
)
