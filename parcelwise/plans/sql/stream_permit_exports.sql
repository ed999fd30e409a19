-- Once every export row has streamed in, the store holds exactly the cleaned permits of both offices.
SELECT source, year, permit_number, geocode, permit_issued_date, address, dwellings, permit_type, needs_review
FROM permits
