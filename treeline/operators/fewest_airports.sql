-- The ten country names with the fewest airports, among names with any; ties by name.
SELECT c.name, CAST(count(*) AS BIGINT) AS airport_count
FROM countries c
JOIN airports a ON c.code = a.iso_country
GROUP BY c.name
ORDER BY airport_count ASC, c.name ASC
LIMIT 10
