-- Rows that break a declared key, each table judged against the accepted rows of those it refers to.
SELECT source_table, record_id, reason
FROM (
    WITH accepted_patients AS (SELECT DISTINCT PatientID FROM patients),
    accepted_clinicians AS (SELECT DISTINCT ClinicianID FROM clinicians),
    judged_appointments AS (
        SELECT AppointmentID AS id, CASE
            WHEN PatientID IS NULL OR PatientID NOT IN (SELECT PatientID FROM accepted_patients WHERE PatientID IS NOT NULL) THEN 'unknown_patient'
            WHEN ClinicianID IS NULL OR ClinicianID NOT IN (SELECT ClinicianID FROM accepted_clinicians WHERE ClinicianID IS NOT NULL) THEN 'unknown_clinician'
        END AS reason
        FROM appointments
    ),
    judged_billing AS (
        SELECT InvoiceID AS id, CASE
            WHEN PatientID IS NULL OR PatientID NOT IN (SELECT PatientID FROM accepted_patients WHERE PatientID IS NOT NULL) THEN 'unknown_patient'
            WHEN AppointmentID IS NULL OR AppointmentID NOT IN (SELECT id FROM judged_appointments WHERE reason IS NULL AND id IS NOT NULL) THEN 'unknown_appointment'
        END AS reason
        FROM billing
    ),
    judged AS (
        SELECT 'patients' AS source_table, PatientID AS id, NULL AS reason FROM patients
        UNION ALL SELECT 'clinicians', ClinicianID, NULL FROM clinicians
        UNION ALL SELECT 'appointments', id, reason FROM judged_appointments
        UNION ALL SELECT 'billing', id, reason FROM judged_billing
    )
    SELECT source_table, id AS record_id, coalesce(reason, 'duplicate_key') AS reason,
        row_number() OVER (PARTITION BY source_table, id, reason) AS copy, reason IS NULL AS sound
    FROM judged
)
WHERE NOT sound OR copy > 1
