SELECT InsuranceType, count(DISTINCT AppointmentID) AS Appointments, count(Amount) AS Invoices,
       sum(Revenue) AS Revenue,
       coalesce(sum(Revenue) FILTER (WHERE PaymentStatus = 'Pending'), 0)::DOUBLE / nullif(sum(Revenue), 0)::DOUBLE AS Pending_Share
FROM master GROUP BY InsuranceType
