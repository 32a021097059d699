-- Stored places whose country is spelled unlike most rows or whose missing state is known from others.
WITH r AS (SELECT 'patron' AS table_name, country, state, city FROM patron
           UNION ALL SELECT 'invoice', billing_country, billing_state, billing_city FROM invoice),
t AS (SELECT *, regexp_replace(country, '^\s+|\s+$', '', 'g') AS spelling FROM r),
best AS (SELECT lower(spelling) AS k, spelling AS new_country FROM t GROUP BY 1, 2
         QUALIFY row_number() OVER (PARTITION BY lower(spelling) ORDER BY COUNT(*) DESC, spelling) = 1),
n AS (SELECT t.*, new_country FROM t LEFT JOIN best ON lower(spelling) = k),
one AS (SELECT new_country, city, MIN(state) AS sole FROM n WHERE state IS NOT NULL AND city IS NOT NULL
        GROUP BY ALL HAVING COUNT(DISTINCT state) = 1)
SELECT table_name, country, state, n.city, n.new_country, COALESCE(state, sole) AS new_state, COUNT(*) AS row_count
FROM n LEFT JOIN one ON n.new_country = one.new_country AND n.city = one.city
WHERE country IS DISTINCT FROM n.new_country OR state IS DISTINCT FROM COALESCE(state, sole) GROUP BY ALL
