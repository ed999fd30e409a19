-- Cleaned city permits: new residential rows, one per year, permit and parcel.
WITH hdr AS (
    SELECT file,
           list_position(cells, 'Permit Number') AS p_id, list_position(cells, 'Geocode') AS p_geo,
           list_position(cells, 'Permit Issued Date') AS p_date, list_position(cells, 'Address') AS p_addr,
           list_position(cells, 'Number Of Dwellings') AS p_dw, list_position(cells, 'Construction Type') AS p_ct,
           list_position(cells, 'Subtype') AS p_sub, list_position(cells, 'Description') AS p_desc
    FROM city_sheet_rows WHERE row_no = 5
),
raw AS (
    SELECT r.file, r.row_no,
           r.cells[h.p_id] AS permit_number, r.cells[h.p_geo] AS geocode, trim(r.cells[h.p_date]) AS issued,
           coalesce(r.cells[h.p_addr], '') AS address,
           coalesce(TRY_CAST(trunc(TRY_CAST(r.cells[h.p_dw] AS DOUBLE)) AS INTEGER), 0) AS dwellings,
           r.cells[h.p_ct] AS construction_type,
           split_part(coalesce(r.cells[h.p_sub], 'None'), ' ', 1) AS permit_type,
           r.cells[h.p_desc] AS description
    FROM city_sheet_rows r JOIN hdr h USING (file) WHERE r.row_no > 5
),
kept AS (
    SELECT *,
           TRY_CAST(nullif(regexp_extract(file, '(\d+)', 1), '') AS INTEGER) AS year,
           CASE
               WHEN regexp_matches(issued, '^\d{4}-\d{1,2}-\d{1,2}([ T].*)?$')
                   THEN TRY_CAST(try_strptime(split_part(issued, ' ', 1), '%Y-%m-%d') AS DATE)
               WHEN regexp_matches(issued, '^\d{1,2}/\d{1,2}/\d{4}$')
                   THEN TRY_CAST(try_strptime(issued, '%m/%d/%Y') AS DATE)
               WHEN regexp_matches(issued, '^\d{1,6}(\.0*)?$')
                   THEN DATE '1899-12-30' + TRY_CAST(regexp_extract(issued, '^(\d+)', 1) AS INTEGER)
           END AS permit_issued_date
    FROM raw
    WHERE permit_number IS NOT NULL AND NOT starts_with(permit_number, 'Total')
      AND strpos(address, 'MSTR') = 0
      AND dwellings >= 1
      AND permit_type IN (SELECT code FROM permit_codes WHERE code_group = 'residential')
)
SELECT 'city' AS source, year, permit_number, geocode,
       arg_min(permit_issued_date, (address, dwellings, file, row_no)) FILTER (WHERE permit_issued_date IS NOT NULL) AS permit_issued_date,
       arg_min(address, (address, dwellings, file, row_no)) AS address,
       arg_min(dwellings, (address, dwellings, file, row_no)) AS dwellings,
       arg_min(construction_type, (address, dwellings, file, row_no)) FILTER (WHERE construction_type IS NOT NULL) AS construction_type,
       arg_min(permit_type, (address, dwellings, file, row_no)) AS permit_type,
       arg_min(description, (address, dwellings, file, row_no)) FILTER (WHERE description IS NOT NULL) AS description,
       'Riverton' AS city,
       false AS needs_review
FROM kept
GROUP BY year, permit_number, geocode
