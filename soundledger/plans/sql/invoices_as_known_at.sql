-- Invoices as known after every row has arrived: the current versions.
SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1
