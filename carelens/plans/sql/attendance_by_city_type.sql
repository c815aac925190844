SELECT city AS City, appointment_type AS Appt_Type,
       count(patient_id) AS Total_Booked,
       count(*) FILTER (WHERE attended) AS Total_Attended,
       round(CAST(100.0 * count(*) FILTER (WHERE attended) / nullif(count(patient_id), 0) AS DECIMAL(38, 10)), 2)::DOUBLE AS Attendance_Rate_Pct
FROM visits
GROUP BY city, appointment_type
