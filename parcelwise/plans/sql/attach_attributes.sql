-- Census blocks with their household statistics.
SELECT b.geoid, b.d002, h.hd01_s04, h.hd01_s07
FROM census_blocks b JOIN household_stats h ON b.geoid = h.geoid
