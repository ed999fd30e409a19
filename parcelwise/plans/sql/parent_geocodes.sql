-- Distinct permit geocodes with their parent parcel id.
SELECT geocode,
       CASE WHEN length(geocode) < 3 THEN geocode ELSE left(geocode, length(geocode) - 3) || '000' END AS parent,
       geocode <> CASE WHEN length(geocode) < 3 THEN geocode ELSE left(geocode, length(geocode) - 3) || '000' END AS is_unit
FROM (SELECT DISTINCT geocode FROM permits WHERE geocode IS NOT NULL)
