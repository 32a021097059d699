-- The ten album-title pairs (formed from ids) found together in the most current invoices.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
ia AS (SELECT DISTINCT cur.invoice_id, al.album_id AS id, al.title AS nm
       FROM invoice_line ln JOIN cur ON ln.invoice_id = cur.invoice_id JOIN track t ON ln.track_id = t.track_id
       JOIN album al ON t.album_id = al.album_id)
SELECT a.nm AS album_1, b.nm AS album_2, COUNT(DISTINCT a.invoice_id) AS frequency
FROM ia a JOIN ia b ON a.invoice_id = b.invoice_id AND a.id < b.id
GROUP BY a.nm, b.nm ORDER BY frequency DESC, album_1 NULLS LAST, album_2 NULLS LAST LIMIT 10
