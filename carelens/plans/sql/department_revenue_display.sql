WITH d AS (
    SELECT department, sum(revenue) AS revenue,
           coalesce(sum(session_fee) FILTER (WHERE payment_status IN ('Pending', 'Waived')), 0.0) AS leakage
    FROM visits WHERE department IS NOT NULL GROUP BY department
),
t AS (
    SELECT *,
           coalesce(trunc(revenue)::BIGINT, 0) AS rv,
           coalesce(trunc(leakage)::BIGINT, 0) AS lv,
           abs(coalesce(trunc(revenue)::BIGINT, 0))::VARCHAR AS rs,
           abs(coalesce(trunc(leakage)::BIGINT, 0))::VARCHAR AS ls
    FROM d
)
SELECT department, revenue, leakage,
       '₹' || CASE WHEN rv < 0 THEN '-' ELSE '' END
           || CASE WHEN length(rs) <= 3 THEN rs
                   ELSE reverse(rtrim(regexp_replace(reverse(left(rs, length(rs) - 3)), '([0-9][0-9])', '\1,', 'g'), ','))
                        || ',' || right(rs, 3) END AS revenue_text,
       '₹' || CASE WHEN lv < 0 THEN '-' ELSE '' END
           || CASE WHEN length(ls) <= 3 THEN ls
                   ELSE reverse(rtrim(regexp_replace(reverse(left(ls, length(ls) - 3)), '([0-9][0-9])', '\1,', 'g'), ','))
                        || ',' || right(ls, 3) END AS leakage_text
FROM t
