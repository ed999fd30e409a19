-- Per source and year: rows matching a parcel with a shape and rows matching an address point.
WITH m AS (
    SELECT source, year,
           geocode IN (SELECT parcelid FROM tax_parcels WHERE geometry IS NOT NULL AND parcelid IS NOT NULL) AS pm,
           address IN (SELECT fulladdress FROM address_points) AS am
    FROM overridden
)
SELECT source, year, count(*) AS rows, count(*) FILTER (WHERE pm) AS parcel_matches,
       count(*) FILTER (WHERE am) AS address_matches,
       count(*) FILTER (WHERE pm) / count(*) AS parcel_rate,
       count(*) FILTER (WHERE am) / count(*) AS address_rate,
       count(*) FILTER (WHERE pm) = count(*) AND count(*) FILTER (WHERE am) = count(*) AS all_matched
FROM m GROUP BY source, year
