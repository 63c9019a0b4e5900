-- Countries no airport refers to.
SELECT c.id, c.code, c.name
FROM countries c
WHERE NOT EXISTS (SELECT 1 FROM airports a WHERE a.iso_country = c.code)
