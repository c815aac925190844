SELECT avg_score, CASE WHEN avg_score >= 0 AND avg_score < 3 THEN 'red'
                       WHEN avg_score >= 3 AND avg_score < 4 THEN 'yellow'
                       WHEN avg_score >= 4 AND avg_score <= 5 THEN 'green' END AS zone
FROM (SELECT avg(satisfaction_score) AS avg_score FROM visits)
