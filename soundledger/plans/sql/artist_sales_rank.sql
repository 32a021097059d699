-- Artists ranked by line revenue over all order lines.
WITH ln AS (SELECT DISTINCT * FROM invoice_line),
r AS (SELECT ar.artist_id, ar.name AS artist_name, SUM(ln.unit_price * ln.quantity) AS revenue, SUM(ln.quantity) AS units
      FROM ln JOIN track t ON ln.track_id = t.track_id JOIN album al ON t.album_id = al.album_id
      JOIN artist ar ON al.artist_id = ar.artist_id GROUP BY ALL)
SELECT artist_id, artist_name, CAST(revenue AS DECIMAL(20,2)) AS revenue, CAST(units AS BIGINT) AS units,
       CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS sales_rank
FROM r
