SELECT a.AppointmentID, a.PatientID, a.ClinicianID, a.Date, a.Duration_Min, a.Status, a.SessionType,
       p.Name AS Name_patient, p.Age, p.Gender, p.Location, p.InsuranceType, p.AdmissionDate,
       c.Name AS Name_clinician, c.Specialization, c.Qualification, c.Experience_Yrs, c.HireDate,
       b.Amount, b.Discount, b.Final_Amount, b.PaymentStatus, b.PaymentMode,
       strftime(a.Date, '%Y-%m') AS Month,
       CAST(year(a.Date) AS INTEGER) AS Year,
       CAST(coalesce(b.Final_Amount, 0) AS DECIMAL(10, 2)) AS Revenue
FROM appointments a
LEFT JOIN billing b ON a.AppointmentID = b.AppointmentID
LEFT JOIN patients p ON a.PatientID = p.PatientID
LEFT JOIN clinicians c ON a.ClinicianID = c.ClinicianID
