-- Airport rows whose country code is NULL or matches no country.
SELECT a.id, a.ident, a.iso_country
FROM airports a
WHERE a.iso_country IS NULL
   OR NOT EXISTS (SELECT 1 FROM countries c WHERE c.code = a.iso_country)
