-- The current version of every invoice: latest recorded_at per invoice_id.
SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1
