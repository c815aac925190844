WITH top AS (
    SELECT Name_clinician FROM master WHERE Name_clinician IS NOT NULL
    GROUP BY Name_clinician ORDER BY sum(Revenue) DESC, Name_clinician LIMIT 1
)
SELECT sum(Revenue) AS total_revenue, count(*) AS total_appointments,
       coalesce(sum(Revenue)::DOUBLE / nullif(count(*), 0), 0.0) AS revenue_per_appointment,
       (SELECT Name_clinician FROM top) AS top_clinician
FROM master
