-- The three (album, genre) groups with the most USA line revenue.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
ln AS (SELECT DISTINCT * FROM invoice_line)
SELECT al.album_id, al.title AS album_name, ge.name AS genre_name,
       CAST(SUM(ln.unit_price * ln.quantity) AS DECIMAL(20,2)) AS total_sales_usa
FROM ln JOIN cur ON ln.invoice_id = cur.invoice_id
JOIN track t ON ln.track_id = t.track_id JOIN album al ON t.album_id = al.album_id
JOIN genre ge ON t.genre_id = ge.genre_id
WHERE cur.billing_country = 'USA'
GROUP BY al.album_id, al.title, ge.name
ORDER BY total_sales_usa DESC NULLS LAST, al.album_id, ge.name
LIMIT 3
