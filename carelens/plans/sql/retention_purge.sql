-- Every contact of a patient on one line; survey answers are no contact.
WITH contacts AS (
    SELECT PatientID, AdmissionDate AS day, false AS pending FROM patients
    UNION ALL SELECT PatientID, Date, false FROM appointments
    UNION ALL SELECT PatientID, Date, PaymentStatus = 'Pending' FROM billing
), kept AS (
    SELECT PatientID FROM contacts GROUP BY PatientID
    HAVING bool_or(pending) OR coalesce(max(day) >= (SELECT max(Date) FROM appointments) - 365, true)
), months AS (
    SELECT PatientID, strftime(max(day), '%Y-%m') AS last_contact_month FROM contacts GROUP BY PatientID
), every_row AS (
    SELECT 'patients' AS source_table, PatientID FROM patients
    UNION ALL SELECT 'appointments', PatientID FROM appointments
    UNION ALL SELECT 'billing', PatientID FROM billing
    UNION ALL SELECT 'feedback', PatientID FROM feedback
)
SELECT source_table, last_contact_month, count(*) AS rows_removed, count(DISTINCT PatientID) AS patients_removed
FROM every_row LEFT JOIN months USING (PatientID)
WHERE PatientID NOT IN (SELECT PatientID FROM kept WHERE PatientID IS NOT NULL) AND EXISTS (SELECT 1 FROM appointments)
GROUP BY ALL
