-- Permits of 2014 to 2016 issued on or before 2016-08-31.
SELECT source, year, permit_number, geocode, permit_issued_date, address, dwellings
FROM permits
WHERE year BETWEEN 2014 AND 2016 AND permit_issued_date <= DATE '2016-08-31'
