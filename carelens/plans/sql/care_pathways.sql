SELECT from_department, to_department, moves, patients, avg_days, moves / sum(moves) OVER (PARTITION BY from_department) AS share
FROM (
    SELECT a.department AS from_department, b.department AS to_department, count(*) AS moves,
        count(DISTINCT patient_id) AS patients, avg(b.appointment_date - a.appointment_date) AS avg_days
    FROM (SELECT DISTINCT patient_id, appointment_date, department FROM visits WHERE attended AND department IS NOT NULL) a
    JOIN (SELECT DISTINCT patient_id, appointment_date, department FROM visits WHERE attended AND department IS NOT NULL) b USING (patient_id)
    JOIN (
        SELECT patient_id, appointment_date AS day, lead(appointment_date) OVER (PARTITION BY patient_id ORDER BY appointment_date) AS next_day
        FROM (SELECT DISTINCT patient_id, appointment_date FROM visits WHERE attended AND department IS NOT NULL AND appointment_date IS NOT NULL)
    ) n USING (patient_id)
    WHERE a.appointment_date = n.day AND b.appointment_date = n.next_day
    GROUP BY ALL
)
