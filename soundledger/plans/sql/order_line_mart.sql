-- Distinct lines of current invoices with catalogue and customer columns where they exist.
SELECT l.invoice_line_id, l.invoice_id, i.customer_id, i.invoice_date, i.billing_country, p.country AS home_country, l.track_id,
       t.name AS track_name, t.album_id, al.title AS album_title, al.artist_id, ar.name AS artist_name, t.genre_id, g.name AS genre_name,
       l.unit_price, l.quantity, l.unit_price * l.quantity AS amount
FROM (SELECT DISTINCT * FROM invoice_line) l
JOIN (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1) i USING (invoice_id)
LEFT JOIN track t ON l.track_id = t.track_id LEFT JOIN album al ON t.album_id = al.album_id LEFT JOIN artist ar ON al.artist_id = ar.artist_id
LEFT JOIN genre g ON t.genre_id = g.genre_id LEFT JOIN patron p ON i.customer_id = p.customer_id
