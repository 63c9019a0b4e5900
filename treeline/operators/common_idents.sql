-- The ten commonest runway low-end identifiers, ties by identifier with NULL last.
SELECT le_ident, CAST(count(le_ident) AS BIGINT) AS ident_count
FROM runways
GROUP BY le_ident
ORDER BY ident_count DESC, le_ident ASC NULLS LAST
LIMIT 10
