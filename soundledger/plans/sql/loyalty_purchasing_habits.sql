-- Order frequency, basket size and spend of customers from the two earliest years and of all later ones.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
early AS (SELECT DISTINCT year(invoice_date) AS y FROM invoice ORDER BY y LIMIT 2),
size AS (SELECT invoice_id, COUNT(DISTINCT track_id) AS tracks FROM invoice_line GROUP BY invoice_id),
o AS (SELECT cur.*, COALESCE(tracks, 0) AS tracks, MIN(invoice_date) OVER (PARTITION BY customer_id) AS first,
             MAX(invoice_date) OVER (PARTITION BY customer_id) AS last, COUNT(*) OVER (PARTITION BY customer_id) AS n
      FROM cur LEFT JOIN size USING (invoice_id)),
k AS (SELECT *, CASE WHEN year(first) IN (SELECT y FROM early) THEN 'Long-Term Users' ELSE 'New Users' END AS customer_type FROM o),
gaps AS (SELECT customer_type, AVG(days) AS days
         FROM (SELECT DISTINCT customer_type, customer_id, date_diff('day', CAST(first AS DATE), CAST(last AS DATE)) / (n - 1) AS days
               FROM k WHERE n > 1) GROUP BY customer_type)
SELECT customer_type, COUNT(DISTINCT customer_id) AS customers, COUNT(*) / COUNT(DISTINCT customer_id) AS orders_per_customer,
       ANY_VALUE(days) AS days_between_orders, AVG(tracks) AS basket_size,
       CAST(SUM(total) AS DOUBLE) / COUNT(DISTINCT customer_id) AS spend_per_customer
FROM k LEFT JOIN gaps USING (customer_type) GROUP BY customer_type
