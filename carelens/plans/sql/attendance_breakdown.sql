SELECT CASE WHEN attended THEN 'Yes' ELSE 'No' END AS attended, count(*) AS count,
       count(*)::DOUBLE / sum(count(*)) OVER () AS share,
       CAST(sum(count(*)) OVER () AS BIGINT) AS total
FROM visits WHERE attended IS NOT NULL GROUP BY 1
