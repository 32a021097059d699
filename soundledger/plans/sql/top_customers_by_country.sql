-- The five highest-spending customers per home country, ties to the smaller id.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
c AS (
  SELECT p.customer_id, p.first_name || ' ' || p.last_name AS customer_name, p.country,
         CAST(SUM(cur.total) AS DECIMAL(20,2)) AS total_revenue
  FROM patron p JOIN cur ON p.customer_id = cur.customer_id GROUP BY ALL)
SELECT customer_id, customer_name, country, total_revenue FROM c
QUALIFY row_number() OVER (PARTITION BY country ORDER BY total_revenue DESC, customer_id) <= 5
