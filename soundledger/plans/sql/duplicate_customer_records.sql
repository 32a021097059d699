-- Trimmed, lower-cased email addresses held by two or more patrons.
SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key, list_sort(list(customer_id)) AS customer_ids,
       COUNT(*) AS records, MIN(customer_id) AS keep_id
FROM patron WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2
