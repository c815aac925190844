SELECT count(DISTINCT PatientID) AS total_patients, count(*) AS total_appointments, sum(Revenue) AS total_revenue,
       (SELECT avg(SatisfactionScore)::DOUBLE FROM feedback) AS avg_satisfaction,
       (count(*) FILTER (WHERE Status = 'No-show'))::DOUBLE / nullif(count(*), 0) AS no_show_rate
FROM master
