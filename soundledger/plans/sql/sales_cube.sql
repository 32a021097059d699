-- Revenue, units, orders and buyers by year, billing country and genre, with every subtotal.
WITH s AS (SELECT year(i.invoice_date) AS year, i.billing_country, t.genre_id, l.unit_price * l.quantity AS amount, l.quantity, i.invoice_id, i.customer_id
           FROM (SELECT DISTINCT * FROM invoice_line) l
           JOIN (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1) i USING (invoice_id)
           LEFT JOIN track t ON l.track_id = t.track_id),
c AS (SELECT concat_ws(',', CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(billing_country) = 0 THEN 'billing_country' END,
                       CASE WHEN grouping(genre_id) = 0 THEN 'genre_id' END) AS grouped_by, year, billing_country, genre_id,
             COALESCE(SUM(amount), 0) AS revenue, COALESCE(SUM(quantity), 0) AS units,
             COUNT(DISTINCT invoice_id) AS orders, COUNT(DISTINCT customer_id) AS buyers
      FROM s GROUP BY CUBE (year, billing_country, genre_id))
SELECT grouped_by, year, billing_country, c.genre_id, g.name AS genre_name, revenue, units, orders, buyers
FROM c LEFT JOIN genre g ON c.genre_id = g.genre_id WHERE orders > 0
