-- Rows per runway low-end identifier over all runways; the NULL group counts 0.
SELECT le_ident, CAST(count(le_ident) AS BIGINT) AS ident_count
FROM runways
GROUP BY le_ident
