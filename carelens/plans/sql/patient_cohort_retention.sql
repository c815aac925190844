WITH dated AS (
    SELECT patient_id, appointment_date FROM visits
    WHERE patient_id IS NOT NULL AND appointment_date IS NOT NULL
),
firsts AS (SELECT patient_id, min(appointment_date) AS first_day FROM dated GROUP BY patient_id),
per_patient AS (
    SELECT f.patient_id, f.first_day,
           count(*) FILTER (WHERE d.appointment_date > f.first_day
                             AND d.appointment_date <= f.first_day + INTERVAL 90 DAY) AS returns
    FROM firsts f JOIN dated d ON d.patient_id = f.patient_id
    GROUP BY f.patient_id, f.first_day
)
SELECT strftime(first_day, '%Y-%m') AS cohort_month, count(*) AS patients,
       count(*) FILTER (WHERE returns > 0) AS returned,
       (count(*) FILTER (WHERE returns > 0))::DOUBLE / count(*) AS return_rate
FROM per_patient GROUP BY 1
