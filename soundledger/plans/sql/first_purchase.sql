-- Each buyer's first purchase date.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1)
SELECT p.customer_id, p.first_name || ' ' || p.last_name AS full_names, CAST(MIN(cur.invoice_date) AS DATE) AS first_payment
FROM patron p JOIN cur ON p.customer_id = cur.customer_id GROUP BY p.customer_id, p.first_name, p.last_name
