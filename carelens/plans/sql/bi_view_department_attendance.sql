SELECT department, attended, count(*) AS appointments
FROM bi WHERE department IS NOT NULL GROUP BY department, attended
