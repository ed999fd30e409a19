-- Every export data row that cleaning drops, with the first rule it fails (rows merged by the city collapse are kept).
WITH city_hdr AS (
    SELECT file,
           list_position(cells, 'Permit Number') AS p_id, list_position(cells, 'Address') AS p_addr,
           list_position(cells, 'Number Of Dwellings') AS p_dw, list_position(cells, 'Subtype') AS p_sub
    FROM city_sheet_rows WHERE row_no = 5
),
city AS (
    SELECT r.file, r.row_no,
           r.cells[h.p_id] AS permit_number,
           coalesce(r.cells[h.p_addr], '') AS address,
           coalesce(TRY_CAST(trunc(TRY_CAST(r.cells[h.p_dw] AS DOUBLE)) AS INTEGER), 0) AS dwellings,
           split_part(coalesce(r.cells[h.p_sub], 'None'), ' ', 1) AS permit_type
    FROM city_sheet_rows r JOIN city_hdr h USING (file) WHERE r.row_no > 5
),
city_reason AS (
    SELECT file, row_no,
           CASE
               WHEN permit_number IS NULL OR starts_with(permit_number, 'Total') THEN 'no_permit'
               WHEN strpos(address, 'MSTR') > 0 THEN 'master_address'
               WHEN permit_type NOT IN (SELECT code FROM permit_codes WHERE code_group = 'residential') OR dwellings < 1
                   THEN 'not_residential'
           END AS reason
    FROM city
),
county_hdr AS (
    SELECT file,
           list_position(cells, 'Permit Id') AS p_id, list_position(cells, 'Geo Code') AS p_geo,
           list_position(cells, 'Issued Date') AS p_date, list_position(cells, 'Property Address') AS p_addr,
           list_position(cells, 'Type Of Work') AS p_work, list_position(cells, 'Description') AS p_desc,
           list_position(cells, 'Property City') AS p_city
    FROM county_sheet_rows WHERE row_no = 1
),
county AS (
    SELECT r.file, r.row_no,
           [CASE WHEN c IN ('na','n/a','NA','N/A','nan') THEN NULL ELSE c END
            FOR c IN [r.cells[h.p_id], r.cells[h.p_geo], r.cells[h.p_date], r.cells[h.p_addr],
                      r.cells[h.p_work], r.cells[h.p_desc], r.cells[h.p_city]]] AS v
    FROM county_sheet_rows r JOIN county_hdr h USING (file) WHERE r.row_no > 1
),
county_reason AS (
    SELECT file, row_no,
           CASE
               WHEN len(list_filter(v, lambda c: c IS NOT NULL)) = 0 THEN 'blank'
               WHEN v[5] IS NULL OR v[5] <> 'New Construction' THEN 'not_new_construction'
               WHEN v[7] IS NULL OR lower(v[7]) NOT IN ('riverton', 'millbrook') THEN 'town'
               WHEN NOT regexp_matches(lower(coalesce(v[6], '')), '(single|duplex|multi|sfr|sf)') THEN 'no_keyword'
           END AS reason
    FROM county
)
SELECT file, row_no, reason FROM city_reason WHERE reason IS NOT NULL
UNION ALL
SELECT file, row_no, reason FROM county_reason WHERE reason IS NOT NULL
