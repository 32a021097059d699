-- Current invoices whose total differs from the sum of their distinct lines.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
ln AS (SELECT DISTINCT * FROM invoice_line),
s AS (SELECT invoice_id, COUNT(*) AS c, SUM(unit_price * quantity) AS a FROM ln GROUP BY invoice_id)
SELECT cur.invoice_id, CAST(COALESCE(s.c, 0) AS BIGINT) AS line_count, CAST(COALESCE(s.a, 0) AS DECIMAL(20,2)) AS line_total,
       cur.total, CAST(cur.total - COALESCE(s.a, 0) AS DECIMAL(21,2)) AS difference
FROM cur LEFT JOIN s ON cur.invoice_id = s.invoice_id
WHERE cur.total <> COALESCE(s.a, 0)
