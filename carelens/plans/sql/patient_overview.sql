SELECT p.PatientID,
    (SELECT count(*) FROM appointments a WHERE a.PatientID = p.PatientID) AS appointments,
    (SELECT count(*) FROM appointments a WHERE a.PatientID = p.PatientID AND Status = 'Completed') AS completed,
    (SELECT count(*) FROM appointments a WHERE a.PatientID = p.PatientID AND Status = 'No-show') AS no_shows,
    (SELECT max(Date) FROM appointments a WHERE a.PatientID = p.PatientID AND Status = 'Completed') AS last_visit,
    c.ClinicianID AS main_clinician,
    coalesce(b.invoices, 0) AS invoices, coalesce(b.billed, 0) AS billed, coalesce(b.outstanding, 0) AS outstanding,
    (SELECT avg(SatisfactionScore) FROM feedback f WHERE f.PatientID = p.PatientID) AS avg_satisfaction
FROM patients p
LEFT JOIN (
    SELECT PatientID, ClinicianID FROM appointments WHERE Status = 'Completed' GROUP BY PatientID, ClinicianID
    QUALIFY row_number() OVER (PARTITION BY PatientID ORDER BY count(*) DESC, max(Date) DESC, ClinicianID) = 1
) c ON c.PatientID = p.PatientID
LEFT JOIN (
    SELECT PatientID, count(*) AS invoices, sum(coalesce(Final_Amount, 0)) AS billed,
        sum(CASE WHEN PaymentStatus = 'Pending' THEN coalesce(Final_Amount, 0) ELSE 0 END) AS outstanding
    FROM (SELECT DISTINCT ON (InvoiceID) * FROM billing)
    GROUP BY PatientID
) b ON b.PatientID = p.PatientID
