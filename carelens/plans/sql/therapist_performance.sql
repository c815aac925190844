SELECT *, CASE WHEN Avg_Sat > 0 AND Avg_Sat <= 3.5 THEN 'Needs Improvement'
               WHEN Avg_Sat > 3.5 AND Avg_Sat <= 4.2 THEN 'Medium'
               WHEN Avg_Sat > 4.2 AND Avg_Sat <= 5 THEN 'High' END AS Performance_Band
FROM (
    SELECT therapist_name, count(patient_id) AS Total_Sessions,
           100.0 * count(*) FILTER (WHERE attended) / count(*) AS Att_Rate,
           avg(satisfaction_score) AS Avg_Sat,
           coalesce(sum(revenue), 0.0) AS Rev_Gen,
           count(*) FILTER (WHERE coalesce(contains(lower(appointment_type), 'crisis') OR contains(lower(appointment_type), 'emergency'), false)) AS Crisis_Sess
    FROM visits WHERE therapist_name IS NOT NULL GROUP BY therapist_name
)
