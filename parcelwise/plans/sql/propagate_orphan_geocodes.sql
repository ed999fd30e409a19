-- Orphan permit geocodes spread to every permit at the addresses carrying them.
WITH orphans AS (
    SELECT DISTINCT geocode FROM overridden
    WHERE geocode IS NOT NULL AND geocode NOT IN (SELECT parcelid FROM tax_parcels WHERE parcelid IS NOT NULL)
),
spread AS (
    SELECT a.fulladdress, min(a.parcelid) AS orphan
    FROM address_points a JOIN orphans o ON a.parcelid = o.geocode GROUP BY a.fulladdress
)
SELECT o.source, o.year, o.permit_number, o.address, coalesce(s.orphan, o.geocode) AS geocode
FROM overridden o LEFT JOIN spread s ON o.address = s.fulladdress
