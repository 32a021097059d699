-- Composers ranked by line revenue over the lines of current invoices.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
ln AS (SELECT DISTINCT * FROM invoice_line),
c AS (
  SELECT t.composer, COUNT(DISTINCT ln.track_id) AS tracks_sold, SUM(ln.quantity) AS units,
         SUM(ln.unit_price * ln.quantity) AS revenue
  FROM ln JOIN cur ON ln.invoice_id = cur.invoice_id JOIN track t ON ln.track_id = t.track_id
  WHERE t.composer IS NOT NULL
  GROUP BY t.composer)
SELECT composer, tracks_sold, CAST(units AS BIGINT) AS units, CAST(revenue AS DECIMAL(20,2)) AS revenue,
       CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS sales_rank
FROM c
