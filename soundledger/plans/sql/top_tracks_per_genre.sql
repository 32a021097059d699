-- The five tracks of each genre with the most units.
WITH ln AS (SELECT DISTINCT * FROM invoice_line),
u AS (SELECT g.genre_id, g.name AS genre_name, t.track_id, t.name AS track_name, CAST(SUM(ln.quantity) AS BIGINT) AS units
      FROM ln JOIN track t ON ln.track_id = t.track_id JOIN genre g ON t.genre_id = g.genre_id GROUP BY ALL)
SELECT genre_id, genre_name, CAST(row_number() OVER (PARTITION BY genre_id ORDER BY units DESC NULLS LAST, track_id) AS INTEGER) AS position,
       track_id, track_name, units
FROM u QUALIFY position <= 5
