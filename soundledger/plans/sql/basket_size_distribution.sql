-- Current invoices per number of distinct tracks on their lines.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
s AS (SELECT cur.invoice_id, COUNT(DISTINCT ln.track_id) AS n FROM cur LEFT JOIN invoice_line ln ON cur.invoice_id = ln.invoice_id GROUP BY cur.invoice_id)
SELECT CAST(n AS BIGINT) AS basket_size, COUNT(*) AS invoices, COUNT(*) / (SELECT COUNT(*) FROM cur)::DOUBLE AS share
FROM s GROUP BY n
