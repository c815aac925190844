WITH base AS (
    SELECT * FROM visits
    WHERE department IS NOT NULL AND payment_status IS NOT NULL AND session_fee IS NOT NULL
),
t AS (
    SELECT CASE WHEN grouping(department) = 1 THEN 'Grand Total' ELSE department END AS department,
           coalesce(sum(session_fee) FILTER (WHERE payment_status = 'Paid'), 0.0) AS Paid,
           coalesce(sum(session_fee) FILTER (WHERE payment_status = 'Pending'), 0.0) AS Pending,
           coalesce(sum(session_fee) FILTER (WHERE payment_status = 'Refunded'), 0.0) AS Refunded,
           coalesce(sum(session_fee) FILTER (WHERE payment_status = 'Waived'), 0.0) AS Waived,
           coalesce(sum(session_fee), 0.0) AS Grand_Total
    FROM base GROUP BY ROLLUP (department)
)
SELECT *, Paid + Pending + Waived AS Total_Billed,
       CASE WHEN Paid + Pending + Waived <> 0 THEN 100.0 * Paid / (Paid + Pending + Waived) ELSE 0.0 END AS Collection_Rate_Pct,
       Pending + Waived AS Leakage
FROM t
