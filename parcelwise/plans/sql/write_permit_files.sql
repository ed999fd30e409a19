-- Permit files read back give the cleaned permits of both offices, row for row.
SELECT source, year, permit_number, geocode, address, dwellings, description
FROM permits
