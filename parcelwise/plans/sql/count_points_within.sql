-- Per neighbourhood name, address point rows strictly inside one of its shapes (inside by even-odd, on no edge).
WITH nh AS (
    SELECT row_number() OVER () AS fid, nhood_name, geometry FROM nhood_areas WHERE geometry IS NOT NULL
),
parts AS (SELECT fid, generate_subscripts(geometry, 1) AS pi, unnest(geometry) AS part FROM nh),
rings AS (SELECT fid, pi, unnest(part) AS ring FROM parts),
idx AS (SELECT fid, pi, ring, unnest(range(1, len(ring) + 1)) AS i FROM rings),
edges AS (
    SELECT fid, pi,
           ring[i].x * 1.000002000004::DOUBLE AS x1, ring[i].y * 1.000002000004::DOUBLE AS y1,
           ring[i % len(ring) + 1].x * 1.000002000004::DOUBLE AS x2, ring[i % len(ring) + 1].y * 1.000002000004::DOUBLE AS y2
    FROM idx
),
boxes AS (
    SELECT fid, min(least(x1, x2)) AS xmin, max(greatest(x1, x2)) AS xmax, min(least(y1, y2)) AS ymin, max(greatest(y1, y2)) AS ymax
    FROM edges GROUP BY fid
),
pts AS (
    SELECT row_number() OVER () AS pid, fulladdress, parcelid, geometry.x AS x, geometry.y AS y FROM address_points
),
per_part AS (
    SELECT p.pid, e.fid, e.pi,
           sum(CASE WHEN (e.y1 > p.y) != (e.y2 > p.y) AND p.x < e.x1 + (p.y - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) THEN 1 ELSE 0 END) AS crossings,
           bool_or((e.x2 - e.x1) * (p.y - e.y1) - (e.y2 - e.y1) * (p.x - e.x1) = 0
                   AND p.x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                   AND p.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
    FROM pts p
    JOIN boxes b ON p.x BETWEEN b.xmin AND b.xmax AND p.y BETWEEN b.ymin AND b.ymax
    JOIN edges e ON e.fid = b.fid
    GROUP BY p.pid, e.fid, e.pi
),
hits AS (
    SELECT pid, fid FROM per_part GROUP BY pid, fid HAVING bool_or(crossings % 2 = 1) AND NOT bool_or(on_edge)
)
SELECT nh.nhood_name, count(DISTINCT h.pid) AS points
FROM hits h JOIN nh USING (fid)
GROUP BY nh.nhood_name
