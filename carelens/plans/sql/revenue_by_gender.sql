SELECT p.Gender, avg(p.Age) AS AverageAge, sum(b.Final_Amount) AS TotalRevenue
FROM patients p JOIN billing b ON p.PatientID = b.PatientID
GROUP BY p.Gender
