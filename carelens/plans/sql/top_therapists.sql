SELECT * FROM (
    SELECT therapist_name AS Therapist, department AS Department,
           round(CAST(avg(satisfaction_score) AS DECIMAL(38, 10)), 2)::DOUBLE AS Avg_Satisfaction,
           count(patient_id) AS Total_Sessions
    FROM visits
    WHERE attended
    GROUP BY therapist_name, department
    HAVING count(patient_id) >= 50
)
ORDER BY Avg_Satisfaction DESC NULLS LAST, Therapist ASC NULLS LAST, Department ASC NULLS LAST
LIMIT 3
