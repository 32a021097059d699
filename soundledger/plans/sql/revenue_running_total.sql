-- Monthly revenue and its running total per billing country.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
m AS (SELECT billing_country, date_trunc('month', invoice_date)::DATE AS month, SUM(total) AS revenue FROM cur GROUP BY 1, 2)
SELECT billing_country, month, CAST(revenue AS DECIMAL(20,2)) AS revenue,
       CAST(SUM(revenue) OVER (PARTITION BY billing_country ORDER BY month) AS DECIMAL(20,2)) AS cumulative_revenue
FROM m
