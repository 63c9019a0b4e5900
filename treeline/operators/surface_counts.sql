-- Joined runways with a known surface, per country name and exact surface.
SELECT c.name, r.surface, CAST(count(*) AS BIGINT) AS surface_type_count
FROM countries c
JOIN airports a ON c.code = a.iso_country
JOIN runways r ON a.id = r.airport_ref
WHERE r.surface IS NOT NULL
GROUP BY c.name, r.surface
