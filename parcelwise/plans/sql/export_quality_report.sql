-- Per export file: data rows below the header, exact repeats, blank rows, missing geocodes and unreadable dates.
WITH city_hdr AS (
    SELECT file, list_position(cells, 'Geocode') AS p_geo, list_position(cells, 'Permit Issued Date') AS p_date
    FROM city_sheet_rows WHERE row_no = 5
),
county_hdr AS (
    SELECT file, list_position(cells, 'Geo Code') AS p_geo, list_position(cells, 'Issued Date') AS p_date
    FROM county_sheet_rows WHERE row_no = 1
),
data AS (
    SELECT r.file, r.cells, r.cells[h.p_geo] AS geocode, trim(r.cells[h.p_date]) AS issued, FALSE AS county_formats
    FROM city_sheet_rows r JOIN city_hdr h USING (file) WHERE r.row_no > 5
    UNION ALL
    SELECT r.file, r.cells, r.cells[h.p_geo] AS geocode, trim(r.cells[h.p_date]) AS issued, TRUE AS county_formats
    FROM county_sheet_rows r JOIN county_hdr h USING (file) WHERE r.row_no > 1
),
dated AS (
    SELECT *,
           CASE
               WHEN regexp_matches(issued, '^\d{4}-\d{1,2}-\d{1,2}([ T].*)?$')
                   THEN TRY_CAST(try_strptime(split_part(issued, ' ', 1), '%Y-%m-%d') AS DATE)
               WHEN regexp_matches(issued, '^\d{1,2}/\d{1,2}/\d{4}$')
                   THEN TRY_CAST(try_strptime(issued, '%m/%d/%Y') AS DATE)
               WHEN county_formats AND regexp_matches(issued, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} (AM|PM)$')
                   THEN TRY_CAST(try_strptime(issued, '%m/%d/%Y %I:%M:%S %p') AS DATE)
               WHEN regexp_matches(issued, '^\d{1,6}(\.0*)?$')
                   THEN DATE '1899-12-30' + TRY_CAST(regexp_extract(issued, '^(\d+)', 1) AS INTEGER)
           END AS d
    FROM data
)
SELECT file,
       count(*) AS data_rows,
       count(*) - count(DISTINCT cells) AS repeats,
       count(*) FILTER (WHERE len(list_filter(cells, lambda c: c IS NOT NULL)) = 0) AS blank_rows,
       count(*) FILTER (WHERE geocode IS NULL OR geocode = 'N/A') AS null_geocodes,
       count(*) FILTER (WHERE issued IS NULL OR d IS NULL) AS bad_dates
FROM dated GROUP BY file
