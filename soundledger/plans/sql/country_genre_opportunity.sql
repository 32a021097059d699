-- Each billing country's genre revenue share against the genre's share of all revenue.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
ln AS (SELECT DISTINCT * FROM invoice_line),
r AS (SELECT cur.billing_country, g.genre_id, g.name AS genre_name, SUM(ln.unit_price * ln.quantity) AS revenue
      FROM ln JOIN cur ON ln.invoice_id = cur.invoice_id JOIN track t ON ln.track_id = t.track_id
      JOIN genre g ON t.genre_id = g.genre_id GROUP BY ALL),
s AS (SELECT *, SUM(revenue) OVER (PARTITION BY billing_country) AS ct, SUM(revenue) OVER (PARTITION BY genre_id) AS gt,
             SUM(revenue) OVER () AS all_rev FROM r)
SELECT billing_country, genre_id, genre_name, CAST(revenue AS DECIMAL(20,2)) AS revenue,
       CAST(revenue AS DOUBLE) / NULLIF(CAST(ct AS DOUBLE), 0) AS country_share,
       CAST(gt AS DOUBLE) / NULLIF(CAST(all_rev AS DOUBLE), 0) AS global_share,
       (CAST(revenue AS DOUBLE) / NULLIF(CAST(ct AS DOUBLE), 0)) / NULLIF(CAST(gt AS DOUBLE) / NULLIF(CAST(all_rev AS DOUBLE), 0), 0) AS "index"
FROM s
