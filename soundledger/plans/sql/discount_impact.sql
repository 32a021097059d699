-- Customers by whether their first order held a line below list price: repeat buyers, revenue, discounts.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
d AS (SELECT l.invoice_id, SUM((t.unit_price - l.unit_price) * quantity) AS given
      FROM (SELECT DISTINCT * FROM invoice_line) l JOIN track t USING (track_id) WHERE l.unit_price < t.unit_price GROUP BY l.invoice_id),
f AS (SELECT customer_id, invoice_id IN (SELECT invoice_id FROM d) AS discounted
      FROM cur QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_id) = 1),
b AS (SELECT customer_id, discounted, COUNT(*) AS n, SUM(total) AS spent, SUM(given) AS given
      FROM cur JOIN f USING (customer_id) LEFT JOIN d USING (invoice_id) GROUP BY ALL)
SELECT CASE WHEN discounted THEN 'Discounted' ELSE 'Full price' END AS first_order, COUNT(*) AS customers,
       COUNT(*) FILTER (n > 1) AS repeat_buyers, COUNT(*) FILTER (n > 1) / COUNT(*) AS repeat_rate, SUM(spent) AS revenue,
       CAST(SUM(spent) AS DOUBLE) / COUNT(*) AS revenue_per_customer, COALESCE(SUM(given), 0) AS discount_given
FROM b GROUP BY discounted
