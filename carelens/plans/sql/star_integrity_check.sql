SELECT 'appointment_unknown_patient' AS "check",
       (SELECT count(*) FROM appointments a WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.PatientID = a.PatientID)) AS issue_count
UNION ALL SELECT 'appointment_unknown_clinician',
       (SELECT count(*) FROM appointments a WHERE NOT EXISTS (SELECT 1 FROM clinicians c WHERE c.ClinicianID = a.ClinicianID))
UNION ALL SELECT 'completed_without_invoice',
       (SELECT count(*) FROM appointments a WHERE a.Status = 'Completed'
          AND NOT EXISTS (SELECT 1 FROM billing b WHERE b.AppointmentID = a.AppointmentID))
UNION ALL SELECT 'invoice_not_completed',
       (SELECT count(*) FROM billing b WHERE NOT EXISTS
          (SELECT 1 FROM appointments a WHERE a.AppointmentID = b.AppointmentID AND a.Status = 'Completed'))
UNION ALL SELECT 'appointment_multiple_invoices',
       (SELECT count(*) FROM (SELECT AppointmentID FROM billing GROUP BY AppointmentID HAVING count(DISTINCT InvoiceID) >= 2))
UNION ALL SELECT 'invoice_double_posted',
       (SELECT count(*) FROM billing) - (SELECT count(*) FROM (SELECT DISTINCT * FROM billing))
UNION ALL SELECT 'final_amount_missing', (SELECT count(*) FROM billing WHERE Final_Amount IS NULL)
UNION ALL SELECT 'feedback_unknown_patient',
       (SELECT count(*) FROM feedback f WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.PatientID = f.PatientID))
