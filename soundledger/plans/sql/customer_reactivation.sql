-- Customers returning more than 180 days after their previous invoice.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
g AS (SELECT customer_id, CAST(invoice_date AS DATE) AS d,
             date_diff('day', CAST(lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_id) AS DATE),
                       CAST(invoice_date AS DATE)) AS gap
      FROM cur)
SELECT customer_id, COUNT(*) AS reactivations, MAX(d) AS last_return_date, CAST(MAX(gap) AS INTEGER) AS longest_gap_days
FROM g WHERE gap > 180 GROUP BY customer_id
