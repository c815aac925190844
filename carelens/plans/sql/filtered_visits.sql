SELECT * FROM visits WHERE year IN (2024) AND city IN ('Varunapur', 'Ostwick')
