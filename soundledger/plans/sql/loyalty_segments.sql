-- Orders of the two earliest invoice years versus all later orders.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
yrs AS (SELECT DISTINCT year(invoice_date) AS y FROM cur ORDER BY y LIMIT 2)
SELECT CASE WHEN year(invoice_date) IN (SELECT y FROM yrs) THEN 'Long-Term Users' ELSE 'New Users' END AS customer_type,
       COUNT(DISTINCT invoice_id) AS total_orders, CAST(SUM(total) AS DECIMAL(20,2)) AS spending_amount,
       CAST(SUM(total) AS DOUBLE) / COUNT(*) AS avg_spent_value
FROM cur GROUP BY 1
