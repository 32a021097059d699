-- (track, artist, genre) name groups ranked by invoice totals over their USA lines.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
ln AS (SELECT DISTINCT * FROM invoice_line),
g AS (
  SELECT t.name AS track_name, ar.name AS artist_name, ge.name AS genre_name,
         SUM(cur.total) AS total_sales, COUNT(*) AS genre_count
  FROM ln JOIN cur ON ln.invoice_id = cur.invoice_id
  JOIN track t ON ln.track_id = t.track_id JOIN album al ON t.album_id = al.album_id
  JOIN artist ar ON al.artist_id = ar.artist_id JOIN genre ge ON t.genre_id = ge.genre_id
  WHERE cur.billing_country = 'USA'
  GROUP BY t.name, ar.name, ge.name)
SELECT track_name, artist_name, genre_name, CAST(total_sales AS DECIMAL(20,2)) AS total_sales,
       CAST(genre_count AS BIGINT) AS genre_count,
       CAST(rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS sales_rank
FROM g
