SELECT strftime(Date, '%Y-%m') AS Month, sum(Final_Amount) AS TotalRevenue, count(InvoiceID) AS TotalInvoices
FROM billing GROUP BY 1
