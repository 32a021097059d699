-- The three artists with the most line revenue in each billing country.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
ln AS (SELECT DISTINCT * FROM invoice_line),
r AS (SELECT cur.billing_country, ar.artist_id, ar.name AS artist_name, SUM(ln.unit_price * ln.quantity) AS revenue
      FROM ln JOIN cur ON ln.invoice_id = cur.invoice_id JOIN track t ON ln.track_id = t.track_id
      JOIN album al ON t.album_id = al.album_id JOIN artist ar ON al.artist_id = ar.artist_id GROUP BY ALL)
SELECT billing_country, CAST(row_number() OVER (PARTITION BY billing_country ORDER BY revenue DESC NULLS LAST, artist_id) AS INTEGER) AS position,
       artist_id, artist_name, CAST(revenue AS DECIMAL(20,2)) AS revenue
FROM r QUALIFY position <= 3
