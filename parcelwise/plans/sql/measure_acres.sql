-- Planar acres of every tax parcel row: per ring the shoelace sum shifted to its first vertex, shells minus holes.
WITH t AS (SELECT row_number() OVER () AS rid, parcelid, geometry FROM tax_parcels),
parts AS (SELECT rid, generate_subscripts(geometry, 1) AS pi, unnest(geometry) AS part FROM t WHERE geometry IS NOT NULL),
rings AS (SELECT rid, pi, generate_subscripts(part, 1) AS ri, unnest(part) AS ring FROM parts),
ring_area AS (
    SELECT rid, pi, ri,
           abs(list_sum([(ring[i].x - ring[1].x) * (ring[i % len(ring) + 1].y - ring[1].y)
                         - (ring[i % len(ring) + 1].x - ring[1].x) * (ring[i].y - ring[1].y)
                         FOR i IN range(1, len(ring) + 1)])) / 2.0 AS a
    FROM rings
),
areas AS (SELECT rid, sum(CASE WHEN ri = 1 THEN a ELSE -a END) AS area FROM ring_area GROUP BY rid)
SELECT t.parcelid, a.area / 43560.0 AS acres FROM t LEFT JOIN areas a USING (rid)
