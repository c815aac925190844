SELECT therapist_name, Crisis_Sess, CAST(row_number() OVER (ORDER BY Crisis_Sess DESC, therapist_name) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY Crisis_Sess DESC, therapist_name) = 1 AS is_leader
FROM (
    SELECT therapist_name,
           count(*) FILTER (WHERE coalesce(contains(lower(appointment_type), 'crisis') OR contains(lower(appointment_type), 'emergency'), false)) AS Crisis_Sess
    FROM visits WHERE therapist_name IS NOT NULL GROUP BY therapist_name
)
ORDER BY Crisis_Sess DESC, therapist_name
LIMIT 10
