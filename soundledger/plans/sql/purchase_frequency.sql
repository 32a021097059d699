-- Per buyer: orders, first and latest dates and mean days between purchases, whole days.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
b AS (
  SELECT p.customer_id, p.first_name || ' ' || p.last_name AS customer_name, COUNT(*) AS n,
         CAST(MIN(cur.invoice_date) AS DATE) AS f, CAST(MAX(cur.invoice_date) AS DATE) AS l
  FROM patron p JOIN cur ON p.customer_id = cur.customer_id GROUP BY ALL)
SELECT customer_id, customer_name, n AS total_purchases, f AS first_purchase_date, l AS latest_purchase_date,
       CAST(CASE WHEN n > 1 THEN (2 * date_diff('day', f, l) + (n - 1)) // (2 * (n - 1)) END AS BIGINT)
         AS avg_days_bet_purchases
FROM b
