-- Genres ranked by line revenue billed in the USA.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
ln AS (SELECT DISTINCT * FROM invoice_line),
g AS (
  SELECT t.genre_id, ge.name AS genre_name, SUM(ln.unit_price * ln.quantity) AS total_sales
  FROM ln JOIN cur ON ln.invoice_id = cur.invoice_id
  JOIN track t ON ln.track_id = t.track_id JOIN genre ge ON t.genre_id = ge.genre_id
  WHERE cur.billing_country = 'USA'
  GROUP BY t.genre_id, ge.name)
SELECT genre_id, genre_name, CAST(total_sales AS DECIMAL(20,2)) AS total_sales,
       CAST(rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS genre_rank
FROM g
