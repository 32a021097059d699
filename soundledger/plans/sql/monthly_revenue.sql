-- Revenue, invoices and distinct buyers per calendar month.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1)
SELECT date_trunc('month', invoice_date)::DATE AS month, CAST(SUM(total) AS DECIMAL(20,2)) AS revenue, COUNT(*) AS invoices,
       COUNT(DISTINCT customer_id) AS buyers
FROM cur GROUP BY 1
