SELECT Name_clinician, count(AppointmentID) AS Total_Sessions, sum(Revenue) AS Total_Revenue
FROM master WHERE Name_clinician IS NOT NULL GROUP BY Name_clinician
