SELECT SessionType, count(*) AS Frequency FROM appointments GROUP BY SessionType
