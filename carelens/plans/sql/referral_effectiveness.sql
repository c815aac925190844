SELECT referral_source AS Referral_Channel,
       count(patient_id) AS Total_Referred,
       count(*) FILTER (WHERE attended) AS Attended_Sessions,
       round(CAST(100.0 * count(*) FILTER (WHERE attended) / nullif(count(patient_id), 0) AS DECIMAL(38, 10)), 2)::DOUBLE AS Attendance_Rate_Pct
FROM visits
GROUP BY referral_source
