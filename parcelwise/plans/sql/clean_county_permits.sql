-- Cleaned county permits: one row per kept export row.
WITH hdr AS (
    SELECT file,
           list_position(cells, 'Permit Id') AS p_id, list_position(cells, 'Geo Code') AS p_geo,
           list_position(cells, 'Issued Date') AS p_date, list_position(cells, 'Property Address') AS p_addr,
           list_position(cells, 'Type Of Work') AS p_work, list_position(cells, 'Description') AS p_desc,
           list_position(cells, 'Property City') AS p_city
    FROM county_sheet_rows WHERE row_no = 1
),
raw AS (
    SELECT r.file, r.row_no,
           r.cells[h.p_id] AS permit_number, r.cells[h.p_geo] AS geocode, r.cells[h.p_date] AS issued,
           r.cells[h.p_addr] AS address, r.cells[h.p_work] AS type_of_work, r.cells[h.p_desc] AS description,
           r.cells[h.p_city] AS city
    FROM county_sheet_rows r JOIN hdr h USING (file) WHERE r.row_no > 1
),
nulled AS (
    SELECT file, row_no,
           CASE WHEN permit_number IN ('na','n/a','NA','N/A','nan') THEN NULL ELSE permit_number END AS permit_number,
           CASE WHEN geocode IN ('na','n/a','NA','N/A','nan') THEN NULL ELSE geocode END AS geocode,
           CASE WHEN issued IN ('na','n/a','NA','N/A','nan') THEN NULL ELSE trim(issued) END AS issued,
           CASE WHEN address IN ('na','n/a','NA','N/A','nan') THEN NULL ELSE address END AS address,
           CASE WHEN type_of_work IN ('na','n/a','NA','N/A','nan') THEN NULL ELSE type_of_work END AS type_of_work,
           CASE WHEN description IN ('na','n/a','NA','N/A','nan') THEN NULL ELSE description END AS description,
           CASE WHEN city IN ('na','n/a','NA','N/A','nan') THEN NULL ELSE city END AS city
    FROM raw
),
kw AS (
    SELECT *, nullif(regexp_extract(lower(description), '(single|duplex|multi|sfr|sf)', 1), '') AS keyword
    FROM nulled
)
SELECT 'county' AS source,
       TRY_CAST(nullif(regexp_extract(file, '(\d+)', 1), '') AS INTEGER) AS year,
       permit_number,
       replace(geocode, '-', '') AS geocode,
       CASE
           WHEN regexp_matches(issued, '^\d{4}-\d{1,2}-\d{1,2}([ T].*)?$')
               THEN TRY_CAST(try_strptime(split_part(issued, ' ', 1), '%Y-%m-%d') AS DATE)
           WHEN regexp_matches(issued, '^\d{1,2}/\d{1,2}/\d{4}$')
               THEN TRY_CAST(try_strptime(issued, '%m/%d/%Y') AS DATE)
           WHEN regexp_matches(issued, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} (AM|PM)$')
               THEN TRY_CAST(try_strptime(issued, '%m/%d/%Y %I:%M:%S %p') AS DATE)
           WHEN regexp_matches(issued, '^\d{1,6}(\.0*)?$')
               THEN DATE '1899-12-30' + TRY_CAST(regexp_extract(issued, '^(\d+)', 1) AS INTEGER)
       END AS permit_issued_date,
       upper(trim(address)) AS address,
       CASE keyword WHEN 'duplex' THEN 2 WHEN 'multi' THEN NULL ELSE 1 END AS dwellings,
       type_of_work AS permit_type,
       description,
       city,
       keyword = 'multi' AS needs_review
FROM kw
WHERE coalesce(permit_number, geocode, issued, address, type_of_work, description, city) IS NOT NULL
  AND type_of_work = 'New Construction'
  AND lower(city) IN ('riverton', 'millbrook')
  AND keyword IS NOT NULL
