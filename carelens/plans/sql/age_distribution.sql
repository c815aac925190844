SELECT age_group, count(*) AS count, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM visits GROUP BY age_group
