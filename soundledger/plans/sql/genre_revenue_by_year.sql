-- Line revenue and units per genre and invoice year, share of the year and rank within it.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
ln AS (SELECT DISTINCT * FROM invoice_line),
g AS (
  SELECT year(cur.invoice_date) AS year, t.genre_id, ge.name AS genre_name,
         SUM(ln.unit_price * ln.quantity) AS revenue, SUM(ln.quantity) AS units
  FROM ln JOIN cur ON ln.invoice_id = cur.invoice_id
  JOIN track t ON ln.track_id = t.track_id JOIN genre ge ON t.genre_id = ge.genre_id
  GROUP BY 1, 2, 3)
SELECT CAST(year AS INTEGER) AS year, genre_id, genre_name, CAST(revenue AS DECIMAL(20,2)) AS revenue,
       CAST(units AS BIGINT) AS units,
       CAST(revenue AS DOUBLE) / NULLIF(CAST(SUM(revenue) OVER (PARTITION BY year) AS DOUBLE), 0) AS year_share,
       CAST(rank() OVER (PARTITION BY year ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS year_rank
FROM g
