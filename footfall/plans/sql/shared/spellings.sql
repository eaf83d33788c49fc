-- Every code and name of a country, in lower case, with the country that it stands for.
SELECT lower(spelling) AS spelling, country, matched_on
FROM (
    SELECT country, alpha_2 AS spelling, 'alpha_2' AS matched_on, 1 AS place FROM countries
    UNION ALL SELECT country, alpha_3, 'alpha_3', 2 FROM countries
    UNION ALL SELECT country, numeric_code, 'numeric_code', 3 FROM countries
    UNION ALL SELECT country, country, 'country', 4 FROM countries
    UNION ALL SELECT country, official_name, 'official_name', 5 FROM countries
    UNION ALL SELECT country, common_name, 'common_name', 6 FROM countries
)
WHERE spelling IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lower(spelling) ORDER BY country, place) = 1
