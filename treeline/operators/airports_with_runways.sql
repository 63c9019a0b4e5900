-- Country-airport pairs with their runways; pairs without runways keep one row of NULLs.
SELECT c.id, c.code, c.name, c.continent, c.wikipedia_link, c.keywords,
       a.id AS airport_id, a.ident, a.type, a.name AS airport_name, a.latitude_deg, a.longitude_deg, a.elevation_ft, a.continent AS airport_continent, a.iso_country, a.iso_region, a.municipality, a.scheduled_service, a.gps_code, a.iata_code, a.local_code, a.home_link, a.wikipedia_link AS airport_wikipedia_link, a.keywords AS airport_keywords,
       r.id AS runway_id, r.airport_ref, r.airport_ident, r.length_ft, r.width_ft, r.surface, r.lighted, r.closed, r.le_ident, r.le_latitude_deg, r.le_longitude_deg, r.le_elevation_ft, r.le_heading_degT, r.le_displaced_threshold_ft, r.he_ident, r.he_latitude_deg, r.he_longitude_deg, r.he_elevation_ft, r.he_heading_degT, r.he_displaced_threshold_ft
FROM countries c
JOIN airports a ON c.code = a.iso_country
LEFT JOIN runways r ON a.id = r.airport_ref
