-- Per genre and artist: USA invoice totals over their lines and percentage of all USA lines.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
ln AS (SELECT DISTINCT * FROM invoice_line),
f AS (SELECT ln.track_id, cur.total FROM ln JOIN cur ON ln.invoice_id = cur.invoice_id WHERE cur.billing_country = 'USA'),
whole AS (SELECT SUM(total) AS total_sales FROM f),
g AS (
  SELECT ge.name AS genre, ar.name AS artist, SUM(f.total) AS genre_sales
  FROM f JOIN track t ON f.track_id = t.track_id JOIN genre ge ON t.genre_id = ge.genre_id
  LEFT JOIN album al ON t.album_id = al.album_id LEFT JOIN artist ar ON al.artist_id = ar.artist_id
  GROUP BY ge.name, ar.name)
SELECT genre, artist, CAST(genre_sales AS DECIMAL(20,2)) AS genre_sales, CAST(total_sales AS DECIMAL(20,2)) AS total_sales,
       ((2 * CAST(genre_sales * 1000000 AS HUGEINT) + CAST(total_sales * 100 AS HUGEINT))
         // (2 * CAST(total_sales * 100 AS HUGEINT))) / 100.0 AS percent_sales
FROM g, whole
