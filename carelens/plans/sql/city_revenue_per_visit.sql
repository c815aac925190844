SELECT city, count(patient_id) AS count, coalesce(sum(revenue), 0.0) AS revenue,
       coalesce(sum(revenue), 0.0) / nullif(count(patient_id), 0) AS revenue_per_appt
FROM visits WHERE city IS NOT NULL GROUP BY city
