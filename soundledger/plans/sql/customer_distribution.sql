-- Customers per home country, state and city; a null state shows as N/A.
SELECT country, COALESCE(state, 'N/A') AS state, city, COUNT(*) AS cust_count
FROM patron GROUP BY country, state, city
