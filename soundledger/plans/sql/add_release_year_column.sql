-- Every album row with a null ReleaseYear appended.
SELECT album_id, title, artist_id, CAST(NULL AS INTEGER) AS ReleaseYear FROM album
