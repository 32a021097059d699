-- Patrons whose lines cover at least three distinct genre ids.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
ln AS (SELECT DISTINCT * FROM invoice_line)
SELECT p.customer_id, p.first_name || ' ' || p.last_name AS customer_name,
       COUNT(DISTINCT t.genre_id) AS distinct_genres_purchased
FROM ln JOIN cur ON ln.invoice_id = cur.invoice_id JOIN patron p ON cur.customer_id = p.customer_id
JOIN track t ON ln.track_id = t.track_id
GROUP BY p.customer_id, p.first_name, p.last_name
HAVING COUNT(DISTINCT t.genre_id) >= 3
