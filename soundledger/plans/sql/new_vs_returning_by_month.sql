-- Per month: first-time and returning buyers and the revenue of each.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
f AS (SELECT customer_id, date_trunc('month', MIN(invoice_date))::DATE AS fm FROM cur GROUP BY customer_id),
m AS (SELECT cur.customer_id, date_trunc('month', invoice_date)::DATE AS month, total, f.fm FROM cur JOIN f USING (customer_id))
SELECT month, COUNT(DISTINCT customer_id) FILTER (WHERE month = fm) AS new_buyers,
       COUNT(DISTINCT customer_id) FILTER (WHERE month > fm) AS returning_buyers,
       CAST(COALESCE(SUM(total) FILTER (WHERE month = fm), 0) AS DECIMAL(20,2)) AS new_revenue,
       CAST(COALESCE(SUM(total) FILTER (WHERE month > fm), 0) AS DECIMAL(20,2)) AS returning_revenue
FROM m GROUP BY month
