-- Every (country, airport) pair with code = iso_country; clashing airport columns renamed.
SELECT c.id, c.code, c.name, c.continent, c.wikipedia_link, c.keywords,
       a.id AS airport_id, a.ident, a.type, a.name AS airport_name, a.latitude_deg, a.longitude_deg, a.elevation_ft, a.continent AS airport_continent, a.iso_country, a.iso_region, a.municipality, a.scheduled_service, a.gps_code, a.iata_code, a.local_code, a.home_link, a.wikipedia_link AS airport_wikipedia_link, a.keywords AS airport_keywords
FROM countries c
JOIN airports a ON c.code = a.iso_country
