-- Customers whose first invoice falls in the two earliest years versus later starters.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
yrs AS (SELECT DISTINCT year(invoice_date) AS y FROM cur ORDER BY y LIMIT 2),
c AS (SELECT customer_id, MIN(invoice_date) AS f, COUNT(*) AS n, SUM(total) AS s FROM cur GROUP BY customer_id)
SELECT CASE WHEN year(f) IN (SELECT y FROM yrs) THEN 'Long-Term Users' ELSE 'New Users' END AS customer_type,
       COUNT(*) AS customers, CAST(SUM(n) AS BIGINT) AS total_orders, CAST(SUM(s) AS DECIMAL(20,2)) AS spending_amount,
       CAST(SUM(s) AS DOUBLE) / SUM(n) AS avg_spent_value
FROM c GROUP BY 1
