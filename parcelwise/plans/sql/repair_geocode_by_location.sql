-- Rows whose address point names an unknown parcel take the smallest parcel id whose shape holds that point (edges included).
WITH best AS (
    SELECT fulladdress,
           min({'x': geometry.x, 'y': geometry.y, 'no_id': parcelid IS NULL, 'id': parcelid}) AS b
    FROM address_points GROUP BY fulladdress
),
stale AS (
    SELECT fulladdress AS address, b.x AS x, b.y AS y FROM best
    WHERE b.id IS NOT NULL AND b.id NOT IN (SELECT parcelid FROM tax_parcels)
),
shapes AS (SELECT row_number() OVER () AS fid, parcelid, geometry FROM tax_parcels WHERE geometry IS NOT NULL),
parts AS (SELECT fid, generate_subscripts(geometry, 1) AS pi, unnest(geometry) AS part FROM shapes),
rings AS (SELECT fid, pi, unnest(part) AS ring FROM parts),
idx AS (SELECT fid, pi, ring, unnest(range(1, len(ring) + 1)) AS i FROM rings),
edges AS (
    SELECT fid, pi, ring[i].x AS x1, ring[i].y AS y1, ring[i % len(ring) + 1].x AS x2, ring[i % len(ring) + 1].y AS y2
    FROM idx
),
boxes AS (
    SELECT fid, min(least(x1, x2)) AS xmin, max(greatest(x1, x2)) AS xmax, min(least(y1, y2)) AS ymin, max(greatest(y1, y2)) AS ymax
    FROM edges GROUP BY fid
),
pts AS (SELECT DISTINCT x, y FROM stale),
per_part AS (
    SELECT p.x, p.y, e.fid, e.pi,
           sum(CASE WHEN (e.y1 > p.y) != (e.y2 > p.y) AND p.x < e.x1 + (p.y - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) THEN 1 ELSE 0 END) AS crossings,
           bool_or((e.x2 - e.x1) * (p.y - e.y1) - (e.y2 - e.y1) * (p.x - e.x1) = 0
                   AND p.x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                   AND p.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
    FROM pts p
    JOIN boxes b ON p.x BETWEEN b.xmin AND b.xmax AND p.y BETWEEN b.ymin AND b.ymax
    JOIN edges e ON e.fid = b.fid
    GROUP BY p.x, p.y, e.fid, e.pi
),
under AS (
    SELECT h.x, h.y, min(s.parcelid) AS parcelid
    FROM (SELECT x, y, fid FROM per_part GROUP BY x, y, fid HAVING bool_or(crossings % 2 = 1 OR on_edge)) h
    JOIN shapes s USING (fid)
    GROUP BY h.x, h.y
),
fixes AS (SELECT s.address, u.parcelid FROM stale s JOIN under u USING (x, y))
SELECT o.source, o.year, o.permit_number, o.address, coalesce(f.parcelid, o.geocode) AS geocode
FROM overridden o LEFT JOIN fixes f ON o.address = f.address
