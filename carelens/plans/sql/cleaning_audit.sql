WITH raw_counts AS (
    SELECT count(*) AS before,
           count(*) FILTER (WHERE contains(appointment_date, '/')) AS slash,
           count(*) FILTER (WHERE session_fee < 0) AS neg_fee,
           count(*) FILTER (WHERE patient_age < 5 OR patient_age > 100) AS bad_age,
           count(*) FILTER (WHERE (patient_age IS NULL OR patient_age BETWEEN 5 AND 100) AND therapist_name IS NULL) AS no_name,
           count(*) FILTER (WHERE (patient_age IS NULL OR patient_age BETWEEN 5 AND 100) AND NOT attended AND satisfaction_score IS NOT NULL) AS bad_score
    FROM visits_raw
),
after AS (SELECT count(*) AS after FROM visits),
both_counts AS (SELECT * FROM raw_counts, after)
SELECT measure, row_count FROM (
    SELECT 'Rows Before' AS measure, before AS row_count FROM both_counts
    UNION ALL SELECT 'Rows After', after FROM both_counts
    UNION ALL SELECT 'Rows Dropped', before - after FROM both_counts
    UNION ALL SELECT 'Date Format (DD/MM/YYYY)', slash FROM both_counts
    UNION ALL SELECT 'Negative Session Fees', neg_fee FROM both_counts
    UNION ALL SELECT 'Invalid Age (Dropped)', bad_age FROM both_counts
    UNION ALL SELECT 'Missing Therapist Names', no_name FROM both_counts
    UNION ALL SELECT 'Invalid Satisfaction Scores', bad_score FROM both_counts
    UNION ALL SELECT 'Exact Duplicate Rows', before - bad_age - after FROM both_counts
)
