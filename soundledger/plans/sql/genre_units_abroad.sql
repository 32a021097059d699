-- Units per genre and customer home country, for customers outside the USA.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
ln AS (SELECT DISTINCT * FROM invoice_line)
SELECT ge.genre_id, ge.name AS genre_name, p.country, CAST(SUM(ln.quantity) AS BIGINT) AS quantity_sold
FROM ln JOIN cur ON ln.invoice_id = cur.invoice_id JOIN patron p ON cur.customer_id = p.customer_id
JOIN track t ON ln.track_id = t.track_id JOIN genre ge ON t.genre_id = ge.genre_id
WHERE p.country <> 'USA'
GROUP BY ge.genre_id, ge.name, p.country
