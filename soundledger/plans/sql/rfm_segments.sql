-- Recency, frequency and monetary quintile scores per buyer (5 is best).
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
e AS (SELECT CAST(MAX(invoice_date) AS DATE) AS e FROM cur),
b AS (SELECT customer_id, CAST(date_diff('day', CAST(MAX(invoice_date) AS DATE), (SELECT e FROM e)) AS INTEGER) AS recency_days,
             COUNT(*) AS frequency, CAST(SUM(total) AS DECIMAL(20,2)) AS monetary FROM cur GROUP BY customer_id)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(6 - ntile(5) OVER (ORDER BY recency_days ASC, customer_id) AS INTEGER) AS r_score,
       CAST(6 - ntile(5) OVER (ORDER BY frequency DESC, customer_id) AS INTEGER) AS f_score,
       CAST(6 - ntile(5) OVER (ORDER BY monetary DESC, customer_id) AS INTEGER) AS m_score,
       CAST(6 - ntile(5) OVER (ORDER BY recency_days ASC, customer_id) AS VARCHAR)
         || CAST(6 - ntile(5) OVER (ORDER BY frequency DESC, customer_id) AS VARCHAR)
         || CAST(6 - ntile(5) OVER (ORDER BY monetary DESC, customer_id) AS VARCHAR) AS rfm
FROM b
