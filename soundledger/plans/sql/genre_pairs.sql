-- The ten genre-name pairs found together in the most current invoices.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
ig AS (SELECT DISTINCT cur.invoice_id, ge.name AS g
       FROM invoice_line ln JOIN cur ON ln.invoice_id = cur.invoice_id
       JOIN track t ON ln.track_id = t.track_id JOIN genre ge ON t.genre_id = ge.genre_id)
SELECT a.g AS genre_1, b.g AS genre_2, COUNT(DISTINCT a.invoice_id) AS frequency
FROM ig a JOIN ig b ON a.invoice_id = b.invoice_id AND a.g < b.g
GROUP BY a.g, b.g ORDER BY frequency DESC, genre_1, genre_2 LIMIT 10
