-- Every stored album row with a null release_year appended.
SELECT album_id, title, artist_id, CAST(NULL AS INTEGER) AS release_year FROM album
