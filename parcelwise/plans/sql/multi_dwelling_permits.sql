-- Permits with at least three dwellings on one parcel.
SELECT DISTINCT source, year, permit_number, total
FROM (SELECT source, year, permit_number, geocode, sum(dwellings) AS total
      FROM permits GROUP BY source, year, permit_number, geocode)
WHERE total >= 3
