-- Distinct airport ids no runway refers to.
SELECT DISTINCT a.id
FROM airports a
WHERE a.id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM runways r WHERE r.airport_ref = a.id)
