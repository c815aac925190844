SELECT patient_gender, count(*) AS count, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM visits WHERE patient_gender IS NOT NULL GROUP BY patient_gender
