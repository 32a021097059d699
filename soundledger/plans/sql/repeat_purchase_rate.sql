-- Per home country: buyers, buyers with two or more orders and their share.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
b AS (SELECT p.customer_id, p.country, COUNT(*) AS n FROM patron p JOIN cur ON p.customer_id = cur.customer_id GROUP BY ALL)
SELECT country, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       COUNT(*) FILTER (WHERE n >= 2) / COUNT(*)::DOUBLE AS repeat_rate
FROM b GROUP BY country
