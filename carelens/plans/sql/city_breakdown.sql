SELECT city AS City, count(patient_id) AS Appts, coalesce(sum(revenue), 0.0) AS Revenue
FROM visits WHERE city IS NOT NULL GROUP BY city
