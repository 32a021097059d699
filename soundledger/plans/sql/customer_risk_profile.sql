-- Buyer order profile with a 90-day churn-risk label on dates.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
cut AS (SELECT CAST(MAX(invoice_date) AS DATE) - 90 AS c FROM cur),
b AS (SELECT p.customer_id, p.country, COUNT(*) AS n, SUM(cur.total) AS s, MAX(cur.invoice_date) AS last
      FROM patron p JOIN cur ON p.customer_id = cur.customer_id GROUP BY ALL)
SELECT customer_id, country, n AS total_orders, CAST(s AS DECIMAL(20,2)) AS total_spent,
       ((2 * CAST(s * 100 AS HUGEINT) + n) // (2 * n)) / 100.0 AS avg_order_value,
       CASE WHEN CAST(last AS DATE) < c THEN 'High Risk - Churned' ELSE 'Low Risk - Active' END AS risk_status
FROM b, cut
