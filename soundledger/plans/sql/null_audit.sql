-- Null counts of every album column.
SELECT 'album' AS table_name, CAST(SUM(CASE WHEN album_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS album_id_nulls,
       CAST(SUM(CASE WHEN title IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS title_nulls,
       CAST(SUM(CASE WHEN artist_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS artist_id_nulls
FROM album
