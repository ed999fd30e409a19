-- Zoning vertices converted from US survey feet to international feet, one row per zone, part, ring and vertex (0-based).
WITH parts AS (
    SELECT zone_id, generate_subscripts(geometry, 1) AS pi, unnest(geometry) AS part FROM zoning_areas WHERE geometry IS NOT NULL
),
rings AS (SELECT zone_id, pi, generate_subscripts(part, 1) AS ri, unnest(part) AS ring FROM parts),
verts AS (SELECT zone_id, pi, ri, generate_subscripts(ring, 1) AS vi, unnest(ring) AS v FROM rings)
SELECT zone_id, CAST(pi - 1 AS INTEGER) AS part, CAST(ri - 1 AS INTEGER) AS ring, CAST(vi - 1 AS INTEGER) AS vertex,
       v.x * 1.000002000004::DOUBLE AS x, v.y * 1.000002000004::DOUBLE AS y, 2256 AS srid
FROM verts
