SELECT column_name, data_type, ordinal, (SELECT count(*) FROM visits) AS row_count
FROM (VALUES
    ('patient_id', 'string', 1), ('appointment_date', 'date', 2), ('therapist_name', 'string', 3),
    ('therapist_id', 'string', 4), ('department', 'string', 5), ('appointment_type', 'string', 6),
    ('patient_age', 'int', 7), ('patient_gender', 'string', 8), ('city', 'string', 9),
    ('session_duration_mins', 'int', 10), ('attended', 'boolean', 11), ('session_fee', 'double', 12),
    ('payment_status', 'string', 13), ('satisfaction_score', 'double', 14), ('wait_time_days', 'int', 15),
    ('referral_source', 'string', 16), ('date_fixed_flag', 'boolean', 17), ('month', 'string', 18),
    ('month_num', 'int', 19), ('year', 'int', 20), ('quarter', 'string', 21), ('age_group', 'string', 22),
    ('revenue', 'double', 23), ('is_weekend', 'boolean', 24)
) AS t(column_name, data_type, ordinal)
