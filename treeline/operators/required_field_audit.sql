-- One row per airport or runway row and required field that is NULL.
SELECT 'airports' AS table_name, id, 'id' AS field FROM airports WHERE id IS NULL
UNION ALL
SELECT 'airports' AS table_name, id, 'ident' AS field FROM airports WHERE ident IS NULL
UNION ALL
SELECT 'airports' AS table_name, id, 'type' AS field FROM airports WHERE type IS NULL
UNION ALL
SELECT 'airports' AS table_name, id, 'name' AS field FROM airports WHERE name IS NULL
UNION ALL
SELECT 'airports' AS table_name, id, 'latitude_deg' AS field FROM airports WHERE latitude_deg IS NULL
UNION ALL
SELECT 'airports' AS table_name, id, 'longitude_deg' AS field FROM airports WHERE longitude_deg IS NULL
UNION ALL
SELECT 'airports' AS table_name, id, 'continent' AS field FROM airports WHERE continent IS NULL
UNION ALL
SELECT 'airports' AS table_name, id, 'iso_country' AS field FROM airports WHERE iso_country IS NULL
UNION ALL
SELECT 'airports' AS table_name, id, 'iso_region' AS field FROM airports WHERE iso_region IS NULL
UNION ALL
SELECT 'airports' AS table_name, id, 'scheduled_service' AS field FROM airports WHERE scheduled_service IS NULL
UNION ALL
SELECT 'runways' AS table_name, id, 'id' AS field FROM runways WHERE id IS NULL
UNION ALL
SELECT 'runways' AS table_name, id, 'airport_ref' AS field FROM runways WHERE airport_ref IS NULL
UNION ALL
SELECT 'runways' AS table_name, id, 'airport_ident' AS field FROM runways WHERE airport_ident IS NULL
