WITH s AS (
    SELECT coalesce(sum(session_fee), 0.0) AS billed,
           coalesce(sum(session_fee) FILTER (WHERE payment_status = 'Pending'), 0.0) AS pending,
           coalesce(sum(session_fee) FILTER (WHERE payment_status = 'Waived'), 0.0) AS waived,
           coalesce(sum(session_fee) FILTER (WHERE payment_status = 'Paid'), 0.0) AS paid
    FROM visits
)
SELECT 1 AS step, 'Total Billed' AS label, billed AS amount, billed AS running FROM s
UNION ALL SELECT 2, 'Pending', -pending, billed - pending FROM s
UNION ALL SELECT 3, 'Waived', -waived, billed - pending - waived FROM s
UNION ALL SELECT 4, 'Net Collected', paid, billed - pending - waived FROM s
