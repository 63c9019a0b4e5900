-- The four report sections as (section, pos, label, surface, n).
WITH counts AS (
    SELECT c.name, count(a.id) AS n
    FROM countries c JOIN airports a ON c.code = a.iso_country
    GROUP BY c.name
), most AS (
    SELECT name, n FROM counts ORDER BY n DESC, name ASC LIMIT 10
), fewest AS (
    SELECT name, n FROM counts ORDER BY n ASC, name ASC LIMIT 10
), idents AS (
    SELECT le_ident, count(le_ident) AS n FROM runways GROUP BY le_ident
    ORDER BY n DESC, le_ident ASC NULLS LAST LIMIT 10
)
SELECT 'most_airports' AS section, CAST(row_number() OVER (ORDER BY n DESC, name ASC) AS INTEGER) AS pos,
       name AS label, CAST(NULL AS VARCHAR) AS surface, CAST(n AS BIGINT) AS n
FROM most
UNION ALL
SELECT 'fewest_airports', CAST(row_number() OVER (ORDER BY n ASC, name ASC) AS INTEGER), name, NULL, CAST(n AS BIGINT)
FROM fewest
UNION ALL
SELECT 'surfaces', NULL, c.name, r.surface, CAST(count(*) AS BIGINT)
FROM countries c JOIN airports a ON c.code = a.iso_country JOIN runways r ON a.id = r.airport_ref
WHERE r.surface IS NOT NULL
GROUP BY c.name, r.surface
UNION ALL
SELECT 'common_idents', CAST(row_number() OVER (ORDER BY n DESC, le_ident ASC NULLS LAST) AS INTEGER), le_ident, NULL,
       CAST(n AS BIGINT)
FROM idents
