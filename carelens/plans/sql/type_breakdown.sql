SELECT appointment_type, count(*) AS count, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM visits WHERE appointment_type IS NOT NULL GROUP BY 1
