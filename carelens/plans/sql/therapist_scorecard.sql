SELECT *, CASE WHEN Avg_Satisfaction IS NULL THEN 'N/A'
               WHEN Avg_Satisfaction > 4.0 THEN 'High'
               WHEN Avg_Satisfaction >= 3.0 THEN 'Medium'
               ELSE 'Needs Improvement' END AS Performance_Band
FROM (
    SELECT therapist_name AS Therapist, therapist_id AS Therapist_ID, department AS Department,
           count(patient_id) AS Total_Sessions,
           (count(*) FILTER (WHERE attended))::DOUBLE / count(*) AS Attendance_Rate,
           avg(satisfaction_score) AS Avg_Satisfaction,
           coalesce(sum(revenue), 0.0) AS Total_Revenue,
           count(*) FILTER (WHERE appointment_type = 'Crisis Intervention') AS Crisis_Handled
    FROM visits
    WHERE therapist_name IS NOT NULL AND department IS NOT NULL
    GROUP BY therapist_name, therapist_id, department
)
