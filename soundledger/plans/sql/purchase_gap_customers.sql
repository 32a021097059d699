-- Buyers with no invoice dated in the three months before their own latest invoice date.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
d AS (SELECT customer_id, CAST(invoice_date AS DATE) AS d FROM cur),
b AS (SELECT customer_id, MIN(d) AS f, MAX(d) AS l FROM d GROUP BY customer_id)
SELECT p.customer_id, p.first_name, p.last_name, b.f AS first_purchase_date, b.l AS last_purchase_date
FROM patron p JOIN b ON p.customer_id = b.customer_id
WHERE NOT EXISTS (
  SELECT 1 FROM d WHERE d.customer_id = b.customer_id
    AND d.d BETWEEN CAST(b.l - INTERVAL 3 MONTH AS DATE) AND CAST(b.l - INTERVAL 1 DAY AS DATE))
