SELECT department AS Department,
       count(patient_id) AS Total_Appointments,
       count(*) FILTER (WHERE attended) AS Attended,
       (count(*) FILTER (WHERE attended))::DOUBLE / count(*) AS Attendance_Rate,
       avg(satisfaction_score) AS Avg_Satisfaction,
       coalesce(sum(revenue), 0.0) AS Total_Revenue,
       avg(wait_time_days) AS Avg_Wait_Time
FROM visits WHERE department IS NOT NULL
GROUP BY department
