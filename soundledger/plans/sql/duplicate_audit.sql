-- Album rows repeated in all columns, with their counts.
SELECT album_id, title, artist_id, COUNT(*) AS cnt FROM album GROUP BY album_id, title, artist_id HAVING COUNT(*) > 1
