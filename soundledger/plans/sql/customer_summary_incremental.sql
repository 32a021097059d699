-- The per-patron purchase summary after applying late invoice rows; equals a full rebuild.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
b AS (SELECT p.customer_id, COUNT(cur.invoice_id) AS n, MIN(cur.invoice_date) AS f, MAX(cur.invoice_date) AS l, SUM(cur.total) AS s
      FROM patron p LEFT JOIN cur ON p.customer_id = cur.customer_id GROUP BY p.customer_id)
SELECT customer_id, n AS orders, f AS first_invoice_at, l AS last_invoice_at, CAST(s AS DECIMAL(20,2)) AS total_spent,
       CASE WHEN n > 0 THEN ((2 * CAST(s * 100 AS HUGEINT) + n) // (2 * n)) / 100.0 END AS avg_order_value
FROM b
