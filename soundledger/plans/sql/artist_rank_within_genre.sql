-- Artists dense-ranked within each genre by USA invoice totals over their lines.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
ln AS (SELECT DISTINCT * FROM invoice_line),
g AS (
  SELECT ge.name AS genre, ar.name AS artist, SUM(cur.total) AS genre_sales
  FROM ln JOIN cur ON ln.invoice_id = cur.invoice_id
  JOIN track t ON ln.track_id = t.track_id JOIN genre ge ON t.genre_id = ge.genre_id
  LEFT JOIN album al ON t.album_id = al.album_id LEFT JOIN artist ar ON al.artist_id = ar.artist_id
  WHERE cur.billing_country = 'USA'
  GROUP BY ge.name, ar.name)
SELECT genre, artist, CAST(genre_sales AS DECIMAL(20,2)) AS genre_sales,
       CAST(dense_rank() OVER (PARTITION BY genre ORDER BY genre_sales DESC) AS INTEGER) AS genre_rank
FROM g
