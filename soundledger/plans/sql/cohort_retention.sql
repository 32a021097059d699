-- Per first-purchase month cohort and month offset: active customers and retention.
WITH cur AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
a AS (SELECT DISTINCT customer_id, date_trunc('month', invoice_date)::DATE AS month FROM cur),
c AS (SELECT customer_id, MIN(month) AS cohort FROM a GROUP BY customer_id),
k AS (SELECT c.cohort AS cohort_month,
             CAST((year(a.month) - year(c.cohort)) * 12 + month(a.month) - month(c.cohort) AS INTEGER) AS months_since,
             COUNT(*) AS active
      FROM a JOIN c USING (customer_id) GROUP BY 1, 2),
z AS (SELECT cohort AS cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, months_since, cohort_size, active, active / cohort_size::DOUBLE AS retention FROM k JOIN z USING (cohort_month)
