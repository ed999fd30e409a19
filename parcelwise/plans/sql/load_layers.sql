-- Each map layer once stored: its rows and its rows without a shape.
SELECT 'tax_parcels' AS layer, count(*) AS rows, count(*) FILTER (WHERE geometry IS NULL) AS null_shapes FROM tax_parcels
UNION ALL SELECT 'address_points', count(*), count(*) FILTER (WHERE geometry IS NULL) FROM address_points
UNION ALL SELECT 'condo_footprints', count(*), count(*) FILTER (WHERE geometry IS NULL) FROM condo_footprints
UNION ALL SELECT 'nhood_areas', count(*), count(*) FILTER (WHERE geometry IS NULL) FROM nhood_areas
UNION ALL SELECT 'zoning_areas', count(*), count(*) FILTER (WHERE geometry IS NULL) FROM zoning_areas
UNION ALL SELECT 'census_blocks', count(*), count(*) FILTER (WHERE geometry IS NULL) FROM census_blocks
