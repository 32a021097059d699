-- Support, confidence and lift for every ordered pair of genres sharing a basket.
WITH ig AS (SELECT DISTINCT ln.invoice_id, t.genre_id FROM invoice_line ln JOIN track t ON ln.track_id = t.track_id
            JOIN genre g ON t.genre_id = g.genre_id),
n AS (SELECT COUNT(DISTINCT invoice_id)::DOUBLE AS n FROM ig),
c AS (SELECT genre_id, COUNT(*) AS k FROM ig GROUP BY genre_id),
p AS (SELECT a.genre_id AS genre_a, b.genre_id AS genre_b, COUNT(*) AS n_both
      FROM ig a JOIN ig b ON a.invoice_id = b.invoice_id AND a.genre_id <> b.genre_id GROUP BY 1, 2)
SELECT genre_a, genre_b, n_both AS "both", n_both / n AS support, n_both / ca.k::DOUBLE AS confidence,
       (n_both / ca.k::DOUBLE) / (cb.k / n) AS lift
FROM p JOIN c ca ON p.genre_a = ca.genre_id JOIN c cb ON p.genre_b = cb.genre_id, n
