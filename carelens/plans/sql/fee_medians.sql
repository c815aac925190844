SELECT appointment_type,
       median(session_fee) FILTER (WHERE session_fee >= 0) AS median_fee,
       count(session_fee) FILTER (WHERE session_fee >= 0) AS fee_count,
       count(*) FILTER (WHERE session_fee < 0) AS negative_count
FROM visits_raw
WHERE appointment_type IS NOT NULL
GROUP BY appointment_type
