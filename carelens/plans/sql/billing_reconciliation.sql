SELECT * FROM (
    SELECT coalesce(a.AppointmentID, i.AppointmentID) AS AppointmentID,
        CASE
            WHEN a.AppointmentID IS NULL THEN 'unknown_appointment'
            WHEN Status = 'Completed' AND i.n IS NULL THEN 'not_billed'
            WHEN Status = 'Completed' AND i.n > 1 THEN 'billed_repeatedly'
            WHEN Status <> 'Completed' AND i.n > 0 THEN 'billed_not_held'
        END AS issue,
        PatientID, SessionType, coalesce(i.n, 0) AS invoices, coalesce(i.amount, 0) AS billed_amount,
        CASE WHEN Status = 'Completed' THEN
            CASE SessionType WHEN 'Therapy' THEN 150 WHEN 'Diagnosis' THEN 250 WHEN 'Follow-up' THEN 100 WHEN 'Consultation' THEN 120 END
        ELSE 0 END AS expected_amount
    FROM appointments a
    FULL JOIN (
        SELECT AppointmentID, count(*) AS n, sum(coalesce(Final_Amount, Amount - Discount)) AS amount
        FROM (SELECT DISTINCT ON (InvoiceID) * FROM billing)
        GROUP BY AppointmentID
    ) i ON a.AppointmentID = i.AppointmentID
)
WHERE issue IS NOT NULL
