-- Per patron: invoice total, count and mean (2 places); non-buyers get null, 0, null.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
b AS (
  SELECT p.customer_id, p.first_name || ' ' || p.last_name AS customer_name, SUM(cur.total) AS s,
         COUNT(cur.invoice_id) AS n
  FROM patron p LEFT JOIN cur ON p.customer_id = cur.customer_id GROUP BY ALL)
SELECT customer_id, customer_name, CAST(s AS DECIMAL(20,2)) AS total_order_value, n AS total_purchases,
       CASE WHEN n > 0 THEN ((2 * CAST(s * 100 AS HUGEINT) + n) // (2 * n)) / 100.0 END AS avg_order_value
FROM b
