SELECT a.ClinicianID, c.Name AS ClinicianName, a.Appointments, a.No_Shows, a.Cancellations,
       a.No_Shows::DOUBLE / a.Appointments AS No_Show_Rate
FROM (
    SELECT ClinicianID, count(*) AS Appointments,
           count(*) FILTER (WHERE Status = 'No-show') AS No_Shows,
           count(*) FILTER (WHERE Status = 'Cancelled') AS Cancellations
    FROM appointments GROUP BY ClinicianID
) a LEFT JOIN clinicians c ON a.ClinicianID = c.ClinicianID
