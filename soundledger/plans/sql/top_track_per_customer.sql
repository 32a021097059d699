-- Per patron, the track (or null group) with the largest summed invoice totals over its lines.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
ln AS (SELECT DISTINCT * FROM invoice_line),
g AS (
  SELECT p.customer_id, p.first_name || ' ' || p.last_name AS customer_name, t.track_id, t.name AS track_name,
         CAST(SUM(ln.quantity) AS BIGINT) AS total_quantity, CAST(SUM(cur.total) AS DECIMAL(20,2)) AS total_sales
  FROM patron p LEFT JOIN cur ON p.customer_id = cur.customer_id
  LEFT JOIN ln ON cur.invoice_id = ln.invoice_id LEFT JOIN track t ON ln.track_id = t.track_id
  GROUP BY p.customer_id, p.first_name, p.last_name, t.track_id, t.name)
SELECT * FROM g
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY total_sales DESC NULLS LAST, track_id NULLS LAST) = 1
