-- Accepted corrections: one line per permit that has exactly one distinct line.
WITH lines AS (SELECT DISTINCT permit_number, address, geocode FROM permit_overrides)
SELECT permit_number, address, geocode
FROM lines
WHERE permit_number IN (SELECT permit_number FROM lines GROUP BY permit_number HAVING count(*) = 1)
