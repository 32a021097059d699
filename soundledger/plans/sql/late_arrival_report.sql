-- Rows, rows recorded over 24 hours late and the largest delay per billing country and invoice month.
SELECT billing_country, date_trunc('month', invoice_date)::DATE AS month, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE epoch_us(recorded_at) - epoch_us(invoice_date) > CAST(24 AS BIGINT) * 3600 * 1000000) AS late_rows,
       MAX(epoch_us(recorded_at) - epoch_us(invoice_date)) / 3600000000.0 AS max_delay_hours
FROM invoice GROUP BY 1, 2
