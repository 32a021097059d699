-- Catalogue tracks on no order line.
SELECT track_id, name, album_id, genre_id FROM track t
WHERE NOT EXISTS (SELECT 1 FROM invoice_line ln WHERE ln.track_id = t.track_id)
