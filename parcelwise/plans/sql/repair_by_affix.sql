-- Rows whose geocode is no parcel take the smallest address point with the same first word and last two words.
WITH known AS (SELECT DISTINCT parcelid FROM tax_parcels),
unmatched AS (
    SELECT DISTINCT address FROM overridden
    WHERE address IS NOT NULL AND (geocode IS NULL OR geocode NOT IN (SELECT parcelid FROM known))
),
row_words AS (SELECT address, list_filter(string_split(address, ' '), lambda w: w <> '') AS ws FROM unmatched),
row_keys AS (SELECT address, ws[1] AS first, array_to_string(ws[-2:], ' ') AS tail FROM row_words WHERE len(ws) >= 3),
point_words AS (SELECT fulladdress, parcelid, list_filter(string_split(fulladdress, ' '), lambda w: w <> '') AS ws FROM address_points),
point_keys AS (
    SELECT fulladdress, parcelid, split_part(fulladdress, ' ', 1) AS first, array_to_string(ws[-2:], ' ') AS tail
    FROM point_words WHERE len(ws) >= 2
),
ranked AS (
    SELECT r.address, p.fulladdress, p.parcelid,
           row_number() OVER (PARTITION BY r.address ORDER BY p.fulladdress, p.parcelid NULLS FIRST) AS rn
    FROM row_keys r JOIN point_keys p ON r.first = p.first AND r.tail = p.tail
    WHERE starts_with(p.fulladdress, r.first || ' ')
),
best AS (SELECT address, fulladdress, parcelid FROM ranked WHERE rn = 1),
flagged AS (
    SELECT o.*, b.fulladdress AS new_address, b.parcelid AS new_geocode,
           b.address IS NOT NULL AND (o.geocode IS NULL OR o.geocode NOT IN (SELECT parcelid FROM known)) AS hit
    FROM overridden o LEFT JOIN best b ON o.address = b.address
)
SELECT source, year, permit_number,
       CASE WHEN hit THEN new_geocode ELSE geocode END AS geocode,
       CASE WHEN hit THEN new_address ELSE address END AS address,
       hit AS repaired
FROM flagged
