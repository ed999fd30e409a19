-- Both offices' cleaned permits.
SELECT source, year, permit_number, geocode, permit_issued_date, address, dwellings, construction_type,
       permit_type, description, city, needs_review
FROM city_permits
UNION ALL
SELECT source, year, permit_number, geocode, permit_issued_date, address, dwellings, NULL AS construction_type,
       permit_type, description, city, needs_review
FROM county_permits
