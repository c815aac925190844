SELECT department, count(patient_id) AS appointments, avg(satisfaction_score) AS avg_satisfaction
FROM visits WHERE department IS NOT NULL GROUP BY department
