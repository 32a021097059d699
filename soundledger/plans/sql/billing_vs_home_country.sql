-- Invoices and revenue per home country and billing country.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1)
SELECT p.country AS home_country, cur.billing_country, p.country IS NOT DISTINCT FROM cur.billing_country AS same_place,
       COUNT(*) AS invoices, CAST(SUM(cur.total) AS DECIMAL(20,2)) AS revenue
FROM cur JOIN patron p ON cur.customer_id = p.customer_id GROUP BY p.country, cur.billing_country
