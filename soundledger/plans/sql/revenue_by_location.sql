-- Invoice totals and counts per billing place over current invoices.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1)
SELECT billing_country, billing_state, billing_city, CAST(SUM(total) AS DECIMAL(20,2)) AS total_revenue,
       COUNT(*) AS total_invoices
FROM cur GROUP BY billing_country, billing_state, billing_city
