-- Countries with an airport or runway element that a search cannot return, and how many of each.
WITH a AS (SELECT DISTINCT * FROM airports),
     faulty_runways AS (
         SELECT airport_ref, count(*) AS n FROM (SELECT DISTINCT * FROM runways)
         WHERE id IS NULL OR airport_ref IS NULL OR airport_ident IS NULL
            OR (length_ft IS NOT NULL AND (NOT regexp_full_match(length_ft, '[+-]?[0-9]+') OR TRY_CAST(length_ft AS BIGINT) IS NULL))
            OR (width_ft IS NOT NULL AND (NOT regexp_full_match(width_ft, '[+-]?[0-9]+') OR TRY_CAST(width_ft AS BIGINT) IS NULL))
            OR (le_elevation_ft IS NOT NULL AND (NOT regexp_full_match(le_elevation_ft, '[+-]?[0-9]+') OR TRY_CAST(le_elevation_ft AS BIGINT) IS NULL))
            OR (le_displaced_threshold_ft IS NOT NULL AND (NOT regexp_full_match(le_displaced_threshold_ft, '[+-]?[0-9]+') OR TRY_CAST(le_displaced_threshold_ft AS BIGINT) IS NULL))
            OR (he_elevation_ft IS NOT NULL AND (NOT regexp_full_match(he_elevation_ft, '[+-]?[0-9]+') OR TRY_CAST(he_elevation_ft AS BIGINT) IS NULL))
            OR (he_displaced_threshold_ft IS NOT NULL AND (NOT regexp_full_match(he_displaced_threshold_ft, '[+-]?[0-9]+') OR TRY_CAST(he_displaced_threshold_ft AS BIGINT) IS NULL))
         GROUP BY airport_ref
     )
SELECT c.id, c.code, c.name,
       CAST(count(*) FILTER (WHERE a.id IS NULL OR a.ident IS NULL OR a.type IS NULL OR a.name IS NULL OR a.latitude_deg IS NULL OR a.longitude_deg IS NULL OR a.continent IS NULL OR a.iso_country IS NULL OR a.iso_region IS NULL OR a.scheduled_service IS NULL) AS BIGINT) AS airport_faults,
       CAST(coalesce(sum(f.n), 0) AS BIGINT) AS runway_faults
FROM countries c
JOIN a ON a.iso_country = c.code
LEFT JOIN faulty_runways f ON f.airport_ref = a.id
GROUP BY c.id, c.code, c.name
HAVING airport_faults > 0 OR runway_faults > 0
