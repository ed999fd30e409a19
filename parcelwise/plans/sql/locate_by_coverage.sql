-- The lookup that matches every row of each source and year, if any.
WITH m AS (
    SELECT source, year,
           geocode IN (SELECT parcelid FROM tax_parcels WHERE geometry IS NOT NULL AND parcelid IS NOT NULL) AS pm,
           address IN (SELECT fulladdress FROM address_points) AS am
    FROM overridden
),
c AS (
    SELECT source, year, count(*) AS rows, count(*) FILTER (WHERE am) AS address_matches,
           count(*) FILTER (WHERE pm) AS parcel_matches
    FROM m GROUP BY source, year
)
SELECT source, year, rows, address_matches, parcel_matches,
       CASE WHEN address_matches = rows THEN 'address' WHEN parcel_matches = rows THEN 'parcel' ELSE 'repair' END AS method
FROM c
