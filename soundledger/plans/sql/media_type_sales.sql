-- Units and line revenue per media type and invoice year.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
ln AS (SELECT DISTINCT * FROM invoice_line)
SELECT m.media_type_id, CAST(year(cur.invoice_date) AS INTEGER) AS year, m.name, CAST(SUM(ln.quantity) AS BIGINT) AS units,
       CAST(SUM(ln.unit_price * ln.quantity) AS DECIMAL(20,2)) AS revenue
FROM ln JOIN cur ON ln.invoice_id = cur.invoice_id JOIN track t ON ln.track_id = t.track_id
JOIN media_type m ON t.media_type_id = m.media_type_id GROUP BY m.media_type_id, year(cur.invoice_date), m.name
