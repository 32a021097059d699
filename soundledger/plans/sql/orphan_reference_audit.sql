-- Null and dangling references between store tables.
SELECT 'invoice.customer_id' AS source, 'patron' AS target, COUNT(*) AS rows, COUNT(*) FILTER (WHERE customer_id IS NULL) AS null_refs,
       COUNT(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM patron WHERE customer_id IS NOT NULL)) AS dangling_refs FROM invoice
UNION ALL
SELECT 'invoice_line.invoice_id', 'invoice', COUNT(*), COUNT(*) FILTER (WHERE invoice_id IS NULL),
       COUNT(*) FILTER (WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT invoice_id FROM invoice WHERE invoice_id IS NOT NULL)) FROM invoice_line
UNION ALL
SELECT 'invoice_line.track_id', 'track', COUNT(*), COUNT(*) FILTER (WHERE track_id IS NULL),
       COUNT(*) FILTER (WHERE track_id IS NOT NULL AND track_id NOT IN (SELECT track_id FROM track WHERE track_id IS NOT NULL)) FROM invoice_line
UNION ALL
SELECT 'track.album_id', 'album', COUNT(*), COUNT(*) FILTER (WHERE album_id IS NULL),
       COUNT(*) FILTER (WHERE album_id IS NOT NULL AND album_id NOT IN (SELECT album_id FROM album WHERE album_id IS NOT NULL)) FROM track
UNION ALL
SELECT 'track.genre_id', 'genre', COUNT(*), COUNT(*) FILTER (WHERE genre_id IS NULL),
       COUNT(*) FILTER (WHERE genre_id IS NOT NULL AND genre_id NOT IN (SELECT genre_id FROM genre WHERE genre_id IS NOT NULL)) FROM track
UNION ALL
SELECT 'track.media_type_id', 'media_type', COUNT(*), COUNT(*) FILTER (WHERE media_type_id IS NULL),
       COUNT(*) FILTER (WHERE media_type_id IS NOT NULL AND media_type_id NOT IN (SELECT media_type_id FROM media_type WHERE media_type_id IS NOT NULL)) FROM track
UNION ALL
SELECT 'album.artist_id', 'artist', COUNT(*), COUNT(*) FILTER (WHERE artist_id IS NULL),
       COUNT(*) FILTER (WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM artist WHERE artist_id IS NOT NULL)) FROM album
