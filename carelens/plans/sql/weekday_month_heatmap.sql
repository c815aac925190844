WITH days AS (
    SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'),
                          (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')) AS d(weekday_num, weekday)
),
cells AS (
    SELECT isodow(appointment_date) AS weekday_num, month_num, count(*) AS n
    FROM visits WHERE appointment_date IS NOT NULL GROUP BY 1, 2
),
grid AS (
    SELECT weekday_num,
           coalesce(sum(n) FILTER (WHERE month_num = 1), 0) AS Jan, coalesce(sum(n) FILTER (WHERE month_num = 2), 0) AS Feb,
           coalesce(sum(n) FILTER (WHERE month_num = 3), 0) AS Mar, coalesce(sum(n) FILTER (WHERE month_num = 4), 0) AS Apr,
           coalesce(sum(n) FILTER (WHERE month_num = 5), 0) AS May, coalesce(sum(n) FILTER (WHERE month_num = 6), 0) AS Jun,
           coalesce(sum(n) FILTER (WHERE month_num = 7), 0) AS Jul, coalesce(sum(n) FILTER (WHERE month_num = 8), 0) AS Aug,
           coalesce(sum(n) FILTER (WHERE month_num = 9), 0) AS Sep, coalesce(sum(n) FILTER (WHERE month_num = 10), 0) AS Oct,
           coalesce(sum(n) FILTER (WHERE month_num = 11), 0) AS Nov, coalesce(sum(n) FILTER (WHERE month_num = 12), 0) AS Dec
    FROM cells GROUP BY weekday_num
)
SELECT d.weekday, CAST(d.weekday_num AS INTEGER) AS weekday_num,
       CAST(Jan AS BIGINT) AS Jan, CAST(Feb AS BIGINT) AS Feb, CAST(Mar AS BIGINT) AS Mar, CAST(Apr AS BIGINT) AS Apr,
       CAST(May AS BIGINT) AS May, CAST(Jun AS BIGINT) AS Jun, CAST(Jul AS BIGINT) AS Jul, CAST(Aug AS BIGINT) AS Aug,
       CAST(Sep AS BIGINT) AS Sep, CAST(Oct AS BIGINT) AS Oct, CAST(Nov AS BIGINT) AS Nov, CAST(Dec AS BIGINT) AS Dec
FROM days d LEFT JOIN grid g ON d.weekday_num = g.weekday_num
