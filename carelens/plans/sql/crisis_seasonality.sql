SELECT month_num AS Appt_Month_Num, month AS Month_Name, count(patient_id) AS Total_Crisis_Sessions
FROM visits
WHERE appointment_type = 'Crisis Intervention'
GROUP BY month_num, month
