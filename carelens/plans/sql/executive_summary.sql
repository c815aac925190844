WITH overall AS (
    SELECT count(*) AS n, sum(revenue) AS rev, count(*) FILTER (WHERE attended) AS att,
           avg(satisfaction_score) AS sat, avg(wait_time_days) AS wait
    FROM visits
),
dept AS (
    SELECT department FROM visits WHERE department IS NOT NULL
    GROUP BY department ORDER BY count(*) DESC, department LIMIT 1
),
ther AS (
    SELECT therapist_name FROM visits WHERE therapist_name IS NOT NULL
    GROUP BY therapist_name ORDER BY count(*) DESC, therapist_name LIMIT 1
)
SELECT n AS total_appointments,
       CASE WHEN n > 0 THEN coalesce(rev, 0.0) END AS total_revenue,
       att::DOUBLE / nullif(n, 0) AS attendance_rate,
       sat AS avg_satisfaction,
       wait AS avg_wait,
       (SELECT department FROM dept) AS most_active_department,
       (SELECT therapist_name FROM ther) AS top_therapist
FROM overall
