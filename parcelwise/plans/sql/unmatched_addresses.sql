-- Corrected permit rows without an address point, or whose chosen point has no parcel id.
WITH best AS (
    SELECT fulladdress, min({'x': geometry.x, 'y': geometry.y, 'no_id': parcelid IS NULL, 'id': parcelid}).id AS pid
    FROM address_points GROUP BY fulladdress
)
SELECT o.source, o.year, o.permit_number, o.address, b.fulladdress IS NOT NULL AS has_point
FROM overridden o LEFT JOIN best b ON o.address = b.fulladdress
WHERE b.fulladdress IS NULL OR b.pid IS NULL
