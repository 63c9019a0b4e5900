-- Ids held by two or more rows: how many rows, and how many different rows.
WITH airport_rows AS (SELECT *, count(*) AS n FROM airports GROUP BY ALL),
     runway_rows AS (SELECT *, count(*) AS n FROM runways GROUP BY ALL)
SELECT 'airports' AS table_name, id, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_rows
FROM airport_rows WHERE id IS NOT NULL GROUP BY id HAVING sum(n) >= 2
UNION ALL
SELECT 'runways' AS table_name, id, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_rows
FROM runway_rows WHERE id IS NOT NULL GROUP BY id HAVING sum(n) >= 2
