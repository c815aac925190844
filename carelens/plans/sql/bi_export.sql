SELECT
    regexp_replace(patient_id, '^[\t\n\x0B\f\r\x1C-\x1F\x{0085}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{0085}\p{Z}]+$', '', 'g') AS patient_id,
    strftime(appointment_date, '%Y-%m-%d') AS appointment_date,
    regexp_replace(therapist_name, '^[\t\n\x0B\f\r\x1C-\x1F\x{0085}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{0085}\p{Z}]+$', '', 'g') AS therapist_name,
    regexp_replace(therapist_id, '^[\t\n\x0B\f\r\x1C-\x1F\x{0085}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{0085}\p{Z}]+$', '', 'g') AS therapist_id,
    regexp_replace(department, '^[\t\n\x0B\f\r\x1C-\x1F\x{0085}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{0085}\p{Z}]+$', '', 'g') AS department,
    regexp_replace(appointment_type, '^[\t\n\x0B\f\r\x1C-\x1F\x{0085}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{0085}\p{Z}]+$', '', 'g') AS appointment_type,
    patient_age,
    regexp_replace(patient_gender, '^[\t\n\x0B\f\r\x1C-\x1F\x{0085}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{0085}\p{Z}]+$', '', 'g') AS patient_gender,
    regexp_replace(city, '^[\t\n\x0B\f\r\x1C-\x1F\x{0085}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{0085}\p{Z}]+$', '', 'g') AS city,
    session_duration_mins,
    CASE WHEN attended THEN 'Yes' WHEN NOT attended THEN 'No' END AS attended,
    session_fee,
    regexp_replace(payment_status, '^[\t\n\x0B\f\r\x1C-\x1F\x{0085}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{0085}\p{Z}]+$', '', 'g') AS payment_status,
    satisfaction_score,
    wait_time_days,
    regexp_replace(referral_source, '^[\t\n\x0B\f\r\x1C-\x1F\x{0085}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{0085}\p{Z}]+$', '', 'g') AS referral_source,
    CASE WHEN date_fixed_flag THEN 'Yes' WHEN NOT date_fixed_flag THEN 'No' END AS date_fixed_flag,
    regexp_replace(month, '^[\t\n\x0B\f\r\x1C-\x1F\x{0085}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{0085}\p{Z}]+$', '', 'g') AS month,
    month_num,
    year,
    regexp_replace(quarter, '^[\t\n\x0B\f\r\x1C-\x1F\x{0085}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{0085}\p{Z}]+$', '', 'g') AS quarter,
    regexp_replace(age_group, '^[\t\n\x0B\f\r\x1C-\x1F\x{0085}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{0085}\p{Z}]+$', '', 'g') AS age_group,
    revenue,
    CASE WHEN is_weekend THEN 'Yes' WHEN NOT is_weekend THEN 'No' END AS is_weekend
FROM visits
