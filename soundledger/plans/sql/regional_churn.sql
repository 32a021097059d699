-- Churned patrons and churn percentage per home place under the six-month rule.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
cut AS (SELECT MAX(invoice_date) - INTERVAL 6 MONTH AS c FROM cur),
l AS (
  SELECT p.customer_id, p.country, COALESCE(p.state, 'N.A') AS state, p.city, MAX(cur.invoice_date) AS last
  FROM patron p LEFT JOIN cur ON p.customer_id = cur.customer_id
  WHERE p.country IS NOT NULL AND p.city IS NOT NULL GROUP BY ALL)
SELECT country, state, city, COUNT(*) FILTER (WHERE last < c) AS churned_customers, COUNT(*) AS total_customers,
       ((2 * 10000 * COUNT(*) FILTER (WHERE last < c) + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS churn_rate
FROM l, cut GROUP BY country, state, city HAVING COUNT(*) FILTER (WHERE last < c) > 0
