-- Rows at addresses of unmatched-parcel rows take the smallest parcel id pointed at that address.
WITH cand AS (
    SELECT DISTINCT address FROM overridden
    WHERE address IS NOT NULL
      AND (geocode IS NULL OR geocode NOT IN (SELECT parcelid FROM tax_parcels WHERE parcelid IS NOT NULL))
),
ids AS (
    SELECT fulladdress, min(parcelid) AS pid FROM address_points WHERE parcelid IS NOT NULL GROUP BY fulladdress
),
fix AS (SELECT c.address, i.pid FROM cand c JOIN ids i ON c.address = i.fulladdress)
SELECT o.source, o.year, o.permit_number, o.address, coalesce(f.pid, o.geocode) AS geocode,
       coalesce(f.pid, o.geocode) IS DISTINCT FROM o.geocode AS changed
FROM overridden o LEFT JOIN fix f ON o.address = f.address
