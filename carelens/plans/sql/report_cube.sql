SELECT year, month_num, city, department, category, value,
    count(*) AS bookings, count(patient_id) AS appointments, count_if(attended) AS attended,
    count_if(coalesce(appointment_type = 'Crisis Intervention', false)) AS crisis_bookings,
    coalesce(sum(revenue), 0) AS revenue,
    coalesce(sum(session_fee), 0) AS fee_total, count(session_fee) AS fee_count,
    coalesce(sum(satisfaction_score), 0) AS score_total, count(satisfaction_score) AS score_count,
    coalesce(sum(wait_time_days), 0) AS wait_total, count(wait_time_days) AS wait_count
FROM (
    SELECT *, 'therapist_name' AS category, therapist_name AS value FROM visits
    UNION ALL SELECT *, 'appointment_type', appointment_type FROM visits
    UNION ALL SELECT *, 'payment_status', payment_status FROM visits
    UNION ALL SELECT *, 'referral_source', referral_source FROM visits
    UNION ALL SELECT *, 'age_group', age_group FROM visits
    UNION ALL SELECT *, 'patient_gender', patient_gender FROM visits
)
GROUP BY ALL
