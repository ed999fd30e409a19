-- Permits with corrections applied and removals dropped.
SELECT p.source, p.year, p.permit_number,
       CASE WHEN o.permit_number IS NOT NULL THEN o.geocode ELSE p.geocode END AS geocode,
       CASE WHEN o.permit_number IS NOT NULL THEN o.address ELSE p.address END AS address,
       p.dwellings,
       o.permit_number IS NOT NULL AS overridden
FROM permits p LEFT JOIN overrides o ON p.permit_number = o.permit_number
WHERE (CASE WHEN o.permit_number IS NOT NULL THEN o.geocode ELSE p.geocode END) IS DISTINCT FROM 'REMOVE'
