-- Historical lifetime value per buyer with status as of the latest invoice date.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
since AS (SELECT CAST(CAST(MAX(invoice_date) AS DATE) - 90 AS TIMESTAMP) AS s FROM cur),
b AS (SELECT p.customer_id, p.first_name || ' ' || p.last_name AS user_name, COUNT(*) AS n, SUM(cur.total) AS s,
             MIN(cur.invoice_date) AS f, MAX(cur.invoice_date) AS l
      FROM patron p JOIN cur ON p.customer_id = cur.customer_id GROUP BY ALL)
SELECT customer_id, user_name, CAST(f AS DATE) AS first_purchase, CAST(l AS DATE) AS last_purchase,
       CAST(date_diff('day', CAST(f AS DATE), CAST(l AS DATE)) AS INTEGER) AS tenure_days,
       CAST(b.s AS DECIMAL(20,2)) AS total_spend, CAST(b.s AS DOUBLE) / n AS avg_spend, n AS purchase_frequency,
       CASE WHEN l >= since.s THEN 'Active' ELSE 'Churned' END AS customer_status
FROM b, since
