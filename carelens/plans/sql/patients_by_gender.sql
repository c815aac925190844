SELECT Gender, count(DISTINCT PatientID) AS PatientCount FROM master WHERE Gender IS NOT NULL GROUP BY Gender
