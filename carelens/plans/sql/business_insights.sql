WITH overall AS (
    SELECT count(*) AS n, sum(revenue) AS rev, count(*) FILTER (WHERE attended) AS att,
           avg(satisfaction_score) AS sat, avg(wait_time_days) AS wait
    FROM visits
),
dept AS (
    SELECT department, count(patient_id) AS appts FROM visits WHERE department IS NOT NULL
    GROUP BY department ORDER BY appts DESC, department LIMIT 1
),
ther AS (
    SELECT therapist_name, avg(satisfaction_score) AS score FROM visits
    WHERE therapist_name IS NOT NULL AND attended
    GROUP BY therapist_name HAVING avg(satisfaction_score) IS NOT NULL
    ORDER BY score DESC, therapist_name LIMIT 1
)
SELECT n AS total_appointments, rev AS total_revenue,
       100.0 * att / nullif(n, 0) AS attendance_pct,
       sat AS avg_satisfaction, wait AS avg_wait,
       (SELECT department FROM dept) AS top_department,
       (SELECT appts FROM dept) AS top_department_appts,
       (SELECT therapist_name FROM ther) AS top_therapist,
       (SELECT score FROM ther) AS top_therapist_score,
       100.0 * (1 - att::DOUBLE / nullif(n, 0)) AS dropout_risk_pct
FROM overall
