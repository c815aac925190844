SELECT total_revenue, leakage, total_billed,
       CASE WHEN total_billed > 0 THEN 100.0 * total_revenue / total_billed ELSE 0.0 END AS collection_pct,
       avg_fee
FROM (
    SELECT coalesce(sum(revenue), 0.0) AS total_revenue,
           coalesce(sum(session_fee) FILTER (WHERE payment_status IN ('Pending', 'Waived')), 0.0) AS leakage,
           coalesce(sum(session_fee), 0.0) AS total_billed,
           avg(session_fee) AS avg_fee
    FROM visits
)
