-- Distinct permit addresses missing from the address points.
SELECT address, count(*) AS rows
FROM overridden
WHERE address IS NOT NULL AND address NOT IN (SELECT fulladdress FROM address_points)
GROUP BY address
