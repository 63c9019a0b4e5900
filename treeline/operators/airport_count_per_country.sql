-- (country, airport) pairs per country name.
SELECT c.name, CAST(count(*) AS BIGINT) AS airport_count
FROM countries c
JOIN airports a ON c.code = a.iso_country
GROUP BY c.name
