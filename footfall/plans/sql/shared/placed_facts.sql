-- Every stored fact with its country.
SELECT f.*, coalesce(l.country, 'Unknown') AS country
FROM wh_facts f LEFT JOIN wh_locations l ON l.id = f.location_key
