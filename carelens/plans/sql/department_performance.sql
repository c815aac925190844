SELECT department AS Department_Name,
       count(patient_id) AS Total_Appointments,
       sum(revenue) AS Total_Revenue
FROM visits
WHERE year = 2024
GROUP BY department
