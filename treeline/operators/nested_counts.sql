-- Per country with airports: its airport elements (distinct airport rows) and their runway elements.
WITH a AS (SELECT DISTINCT * FROM airports),
     r AS (SELECT DISTINCT * FROM runways),
     per_airport AS (SELECT airport_ref, count(*) AS n FROM r GROUP BY airport_ref)
SELECT c.id, c.code, c.name,
       CAST(count(*) AS BIGINT) AS airport_count,
       CAST(coalesce(sum(p.n), 0) AS BIGINT) AS runway_count
FROM countries c
JOIN a ON a.iso_country = c.code
LEFT JOIN per_airport p ON p.airport_ref = a.id
GROUP BY c.id, c.code, c.name
