-- Export files with their office, the year in their name and their sheet-row count.
SELECT 'city' AS source, file, TRY_CAST(nullif(regexp_extract(file, '(\d+)', 1), '') AS INTEGER) AS year, count(*) AS rows
FROM city_sheet_rows GROUP BY file
UNION ALL
SELECT 'county', file, TRY_CAST(nullif(regexp_extract(file, '(\d+)', 1), '') AS INTEGER), count(*)
FROM county_sheet_rows GROUP BY file
