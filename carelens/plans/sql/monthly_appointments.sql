SELECT year AS Appt_Year, month_num AS Appt_Month, month AS Month_Name,
       count(patient_id) AS Total_Appointments
FROM visits
GROUP BY year, month_num, month
