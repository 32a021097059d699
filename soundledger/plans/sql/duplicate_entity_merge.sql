-- Patrons with one email and artists with one name: retired and kept ids, and the rows that held a retired id.
WITH p AS (SELECT customer_id AS id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS k FROM patron),
a AS (SELECT artist_id AS id, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS k FROM artist)
SELECT 'patron' AS entity, id AS retired_id, kept AS kept_id, (SELECT COUNT(*) FROM invoice WHERE customer_id = id) AS references_moved
FROM p JOIN (SELECT k, MIN(id) AS kept FROM p WHERE k <> '' GROUP BY k) USING (k) WHERE id <> kept
UNION ALL
SELECT 'artist', id, kept, (SELECT COUNT(*) FROM album WHERE artist_id = id)
FROM a JOIN (SELECT k, MIN(id) AS kept FROM a WHERE k <> '' GROUP BY k) USING (k) WHERE id <> kept
