-- Per home place: buyers, purchases, spend, mean of mean orders (6 then 2 places) and mean orders.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
b AS (
  SELECT p.customer_id, p.country, COALESCE(p.state, 'N.A') AS state, p.city, COUNT(*) AS orders,
         SUM(cur.total) AS spend
  FROM patron p JOIN cur ON p.customer_id = cur.customer_id GROUP BY ALL),
m AS (SELECT *, (2 * CAST(spend * 1000000 AS HUGEINT) + orders) // (2 * orders) AS mean_micros FROM b)
SELECT country, state, city, COUNT(*) AS total_customers, CAST(SUM(orders) AS BIGINT) AS total_purchases,
       CAST(SUM(spend) AS DECIMAL(20,2)) AS total_spending,
       ((2 * SUM(mean_micros) + COUNT(*) * 10000) // (2 * COUNT(*) * 10000)) / 100.0 AS avg_order_value,
       ((2 * SUM(orders) * 100 + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS avg_purchase_frequency
FROM m GROUP BY country, state, city
