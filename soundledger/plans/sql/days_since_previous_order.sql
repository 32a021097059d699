-- Each current invoice's position in its customer's sequence and the gap to the previous one.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1)
SELECT invoice_id, customer_id,
       CAST(row_number() OVER w AS INTEGER) AS order_number,
       lag(invoice_id) OVER w AS previous_invoice_id,
       CAST(date_diff('day', CAST(lag(invoice_date) OVER w AS DATE), CAST(invoice_date AS DATE)) AS INTEGER) AS gap_days
FROM cur WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_date, invoice_id)
