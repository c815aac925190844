SELECT word, count(*) AS comments, avg(SatisfactionScore) AS avg_satisfaction, avg(ImprovementIndex) AS avg_improvement
FROM (
    SELECT unnest(list_distinct(regexp_extract_all(lower(Comments), '[\p{L}\p{M}\p{Nd}]+'))) AS word, SatisfactionScore, ImprovementIndex
    FROM feedback
)
GROUP BY word
