-- Requests per country and UTC day; a backslash must stand before %, _ or another backslash.
WITH q AS (
    SELECT DISTINCT request_id, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day,
           lower('%' || criteria || '%') AS pattern, coalesce(search_by, 'byName') AS search_by
    FROM search_requests
    WHERE criteria <> '' AND regexp_full_match(criteria, '([^\\]|\\[%_\\])*')
)
SELECT q.day, c.id, c.code, c.name, CAST(count(*) AS BIGINT) AS request_count
FROM q JOIN countries c
  ON CASE q.search_by WHEN 'byName' THEN lower(c.name) LIKE q.pattern ESCAPE '\'
                      WHEN 'byCode' THEN lower(c.code) LIKE q.pattern ESCAPE '\' ELSE false END
GROUP BY q.day, c.id, c.code, c.name
