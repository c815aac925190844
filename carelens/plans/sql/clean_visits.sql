-- The cleaned booking table, stated in plain SQL (DuckDB dialect) over the
-- raw view visits_raw: parse days, repair negative fees with the per-type
-- exact median, drop impossible ages, back-fill names, clear unattended
-- scores, remove exact repeats, then add the derived columns.
WITH parsed AS (
    SELECT
        patient_id,
        CASE
            WHEN contains(appointment_date, '/') THEN
                CASE WHEN regexp_full_match(appointment_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                     THEN try_strptime(appointment_date, '%d/%m/%Y')::DATE END
            ELSE
                CASE WHEN regexp_full_match(appointment_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                     THEN try_strptime(appointment_date, '%Y-%m-%d')::DATE END
        END AS appointment_date,
        therapist_name, therapist_id, department, appointment_type,
        CAST(patient_age AS INTEGER) AS patient_age,
        patient_gender, city,
        CAST(session_duration_mins AS INTEGER) AS session_duration_mins,
        attended,
        CAST(session_fee AS DOUBLE) AS session_fee,
        payment_status,
        CAST(satisfaction_score AS DOUBLE) AS satisfaction_score,
        CAST(wait_time_days AS INTEGER) AS wait_time_days,
        referral_source,
        coalesce(contains(appointment_date, '/'), false) AS date_fixed_flag
    FROM visits_raw
),
medians AS (
    SELECT appointment_type, median(session_fee) FILTER (WHERE session_fee >= 0) AS median_fee
    FROM visits_raw
    WHERE appointment_type IS NOT NULL
    GROUP BY appointment_type
),
donors AS (
    SELECT therapist_id, max(therapist_name) AS donor_name
    FROM visits_raw
    WHERE (patient_age IS NULL OR patient_age BETWEEN 5 AND 100) AND therapist_name IS NOT NULL
    GROUP BY therapist_id
),
repaired AS (
    SELECT DISTINCT
        p.patient_id,
        p.appointment_date,
        coalesce(p.therapist_name, d.donor_name) AS therapist_name,
        p.therapist_id, p.department, p.appointment_type, p.patient_age,
        p.patient_gender, p.city, p.session_duration_mins, p.attended,
        CASE WHEN p.session_fee < 0 THEN coalesce(m.median_fee, 0.0) ELSE p.session_fee END AS session_fee,
        p.payment_status,
        CASE WHEN p.attended THEN p.satisfaction_score END AS satisfaction_score,
        p.wait_time_days, p.referral_source, p.date_fixed_flag
    FROM parsed p
    LEFT JOIN medians m ON p.appointment_type = m.appointment_type
    LEFT JOIN donors d ON p.therapist_id = d.therapist_id
    WHERE p.patient_age IS NULL OR p.patient_age BETWEEN 5 AND 100
)
SELECT
    *,
    strftime(appointment_date, '%B') AS month,
    CAST(month(appointment_date) AS INTEGER) AS month_num,
    CAST(year(appointment_date) AS INTEGER) AS year,
    CASE WHEN appointment_date IS NOT NULL THEN 'Q' || quarter(appointment_date) END AS quarter,
    CASE
        WHEN patient_age <= 25 THEN '18-25'
        WHEN patient_age <= 35 THEN '26-35'
        WHEN patient_age <= 45 THEN '36-45'
        WHEN patient_age <= 55 THEN '46-55'
        ELSE '56+'
    END AS age_group,
    CASE WHEN payment_status = 'Paid' THEN session_fee ELSE 0.0 END AS revenue,
    dayofweek(appointment_date) IN (0, 6) AS is_weekend
FROM repaired
