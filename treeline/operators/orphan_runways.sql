-- Runway rows whose airport_ref matches no airport id.
SELECT r.id, r.airport_ref, r.airport_ident
FROM runways r
WHERE NOT EXISTS (SELECT 1 FROM airports a WHERE a.id = r.airport_ref)
