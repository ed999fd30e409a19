-- Rows on parcels of unmatched-address rows take the parcel's shortest address.
WITH best AS (
    SELECT fulladdress, min({'x': geometry.x, 'y': geometry.y, 'no_id': parcelid IS NULL, 'id': parcelid}).id AS pid
    FROM address_points GROUP BY fulladdress
),
unmatched AS (
    SELECT DISTINCT o.geocode FROM overridden o LEFT JOIN best b ON o.address = b.fulladdress
    WHERE (b.fulladdress IS NULL OR b.pid IS NULL) AND o.geocode IS NOT NULL
),
shortest AS (
    SELECT parcelid, arg_min(fulladdress, (length(fulladdress), fulladdress)) AS new_address
    FROM address_points WHERE parcelid IS NOT NULL GROUP BY parcelid
),
fix AS (SELECT u.geocode, s.new_address FROM unmatched u JOIN shortest s ON u.geocode = s.parcelid)
SELECT o.source, o.year, o.permit_number, o.geocode,
       CASE WHEN f.new_address IS NOT NULL AND f.new_address IS DISTINCT FROM o.address THEN f.new_address ELSE o.address END AS address,
       CASE WHEN f.new_address IS NOT NULL AND f.new_address IS DISTINCT FROM o.address
            THEN 'CHANGED: ' || coalesce(o.address, '') END AS notes
FROM overridden o LEFT JOIN fix f ON o.geocode = f.geocode
