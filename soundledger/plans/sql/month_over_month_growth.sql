-- Every month from first to last with revenue, previous month's revenue and the change in percent.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
m AS (SELECT date_trunc('month', invoice_date)::DATE AS month, SUM(total) AS revenue FROM cur GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m),
f AS (SELECT cal.month, COALESCE(m.revenue, 0) AS revenue FROM cal LEFT JOIN m USING (month)),
p AS (SELECT month, revenue, lag(revenue) OVER (ORDER BY month) AS prev FROM f),
c AS (SELECT *, CAST((revenue - prev) * 1000000 AS HUGEINT) AS num, CAST(prev * 100 AS HUGEINT) AS den FROM p)
SELECT month, CAST(revenue AS DECIMAL(20,2)) AS revenue, CAST(prev AS DECIMAL(20,2)) AS previous_revenue,
       CASE WHEN prev IS NOT NULL AND prev <> 0 THEN sign(num) * ((2 * abs(num) + den) // (2 * den)) / 100.0 END AS growth_pct
FROM c
