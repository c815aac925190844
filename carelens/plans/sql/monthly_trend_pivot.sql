WITH per AS (
    SELECT month_num, month, year,
           count(patient_id) AS appts, sum(revenue) AS rev,
           (count(*) FILTER (WHERE attended))::DOUBLE / count(*) AS att
    FROM visits WHERE appointment_date IS NOT NULL
    GROUP BY month_num, month, year
),
wide AS (
    SELECT month_num, month AS Month,
           max(appts) FILTER (WHERE year = 2023) AS Appts_2023,
           max(appts) FILTER (WHERE year = 2024) AS Appts_2024,
           max(rev) FILTER (WHERE year = 2023) AS Rev_2023,
           max(rev) FILTER (WHERE year = 2024) AS Rev_2024,
           max(att) FILTER (WHERE year = 2023) AS AttRate_2023,
           max(att) FILTER (WHERE year = 2024) AS AttRate_2024
    FROM per GROUP BY month_num, month
)
SELECT Month, Appts_2023, Appts_2024, Rev_2023, Rev_2024, AttRate_2023, AttRate_2024 FROM (
    SELECT * FROM wide
    UNION ALL
    SELECT 13, 'Grand Total', sum(Appts_2023), sum(Appts_2024), sum(Rev_2023), sum(Rev_2024),
           avg(AttRate_2023), avg(AttRate_2024)
    FROM wide
) ORDER BY month_num
