-- Countries whose lower-cased name contains 'lu' (the default search text).
SELECT id, code, name
FROM countries
WHERE contains(lower(name), 'lu')
