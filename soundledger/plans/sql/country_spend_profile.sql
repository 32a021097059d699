-- Per home country: buyers with lines, mean spend (totals once per line) and mean lines with a track.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
ln AS (SELECT DISTINCT * FROM invoice_line),
c AS (
  SELECT p.customer_id, p.country, SUM(cur.total) AS spend, COUNT(ln.track_id) AS lines
  FROM ln JOIN cur ON ln.invoice_id = cur.invoice_id JOIN patron p ON cur.customer_id = p.customer_id
  GROUP BY p.customer_id, p.country)
SELECT country, COUNT(*) AS number_of_customers,
       ((2 * CAST(SUM(spend) * 100 AS HUGEINT) + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS avg_total_spent_per_customer,
       ((2 * SUM(lines) * 100 + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS avg_tracks_per_customer
FROM c GROUP BY country
