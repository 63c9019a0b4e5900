-- Countries whose lower-cased code contains 'n' (the default code search text).
SELECT id, code, name
FROM countries
WHERE contains(lower(code), 'n')
