-- Tracks ranked by the revenue of their own USA lines.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
ln AS (SELECT DISTINCT * FROM invoice_line),
r AS (SELECT t.track_id, t.name AS track_name, SUM(ln.unit_price * ln.quantity) AS revenue, SUM(ln.quantity) AS units, COUNT(*) AS lines
      FROM ln JOIN cur ON ln.invoice_id = cur.invoice_id JOIN track t ON ln.track_id = t.track_id
      WHERE cur.billing_country = 'USA' GROUP BY ALL)
SELECT track_id, track_name, CAST(revenue AS DECIMAL(20,2)) AS revenue, CAST(units AS BIGINT) AS units, lines,
       CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM r
