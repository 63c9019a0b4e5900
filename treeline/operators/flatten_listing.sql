-- Listing rows of the country trees: one per runway element, one per airport element without runways.
WITH a AS (SELECT DISTINCT * FROM airports),
     r AS (SELECT DISTINCT * FROM runways)
SELECT c.name AS country_name, c.code AS country_code, a.id AS airport_id, a.ident, a.name AS airport_name, a.type,
       r.id AS runway_id, r.le_ident, r.surface,
       CASE WHEN regexp_full_match(r.length_ft, '[+-]?[0-9]+') THEN TRY_CAST(r.length_ft AS BIGINT) END AS length_ft,
       CASE WHEN regexp_full_match(r.width_ft, '[+-]?[0-9]+') THEN TRY_CAST(r.width_ft AS BIGINT) END AS width_ft,
       CASE WHEN r.lighted IS NOT NULL THEN r.lighted <> '0' END AS lighted,
       CASE WHEN r.closed IS NOT NULL THEN r.closed <> '0' END AS closed
FROM countries c
JOIN a ON a.iso_country = c.code
LEFT JOIN r ON r.airport_ref = a.id
