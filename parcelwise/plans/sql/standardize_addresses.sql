-- Each distinct permit address split into house number, street name, street type and a LIKE pattern.
WITH a AS (SELECT DISTINCT address FROM permits WHERE address IS NOT NULL),
s1 AS (SELECT address, upper(address) AS u FROM a),
s2 AS (SELECT address, u, trim(regexp_replace(u, '(?s)#.*$', '')) AS s FROM s1),
s3 AS (SELECT address, u, regexp_replace(s, '^([^\s-]*)-\S*', '\1') AS s FROM s2),
s4 AS (SELECT address, u, trim(regexp_replace(s, '\s+', ' ', 'g')) AS s FROM s3),
s5 AS (SELECT address, u, regexp_replace(regexp_replace(s, ' APT \S+$', ''), ' \D$', '') AS s FROM s4),
parts AS (
    SELECT address, u,
           nullif(regexp_extract(s, '(\d+) ', 1), '') AS number,
           nullif(regexp_replace(regexp_extract_all(s, '(\w{3,}) ', 1)[-1], '^0+', ''), '') AS name,
           list_filter(string_split(s, ' '), lambda w: w IN ('AVE', 'ST', 'RD', 'WAY', 'DR', 'LN', 'CT', 'PL', 'BLVD', 'LP', 'RISE'))[1] AS suffix
    FROM s5
)
SELECT address,
       CASE WHEN empty THEN NULL WHEN parsed THEN number END AS number,
       CASE WHEN empty THEN NULL WHEN parsed THEN name END AS name,
       CASE WHEN empty THEN NULL ELSE suffix END AS suffix,
       CASE WHEN empty THEN NULL WHEN parsed THEN number || ' %' || name || ' %' END AS pattern,
       NOT empty AND parsed AS parsed
FROM (SELECT *, trim(u) = '' AS empty, number IS NOT NULL AND name IS NOT NULL AS parsed FROM parts)
