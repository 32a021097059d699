-- Track pairs on at least five distinct invoice ids of the order lines.
WITH it AS (SELECT DISTINCT invoice_id, track_id FROM invoice_line WHERE track_id IS NOT NULL)
SELECT a.track_id AS track_a, b.track_id AS track_b, COUNT(*) AS orders
FROM it a JOIN it b ON a.invoice_id = b.invoice_id AND a.track_id < b.track_id
GROUP BY a.track_id, b.track_id HAVING COUNT(*) >= 5
