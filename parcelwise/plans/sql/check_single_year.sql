-- Per export file: distinct calendar years of its issue dates, the first year, unreadable dates, and whether it spans one year.
WITH city_hdr AS (
    SELECT file, list_position(cells, 'Permit Number') AS p_id, list_position(cells, 'Permit Issued Date') AS p_date
    FROM city_sheet_rows WHERE row_no = 5
),
city AS (
    SELECT r.file, trim(r.cells[h.p_date]) AS issued, FALSE AS county_formats
    FROM city_sheet_rows r JOIN city_hdr h USING (file)
    WHERE r.row_no > 5 AND r.cells[h.p_id] IS NOT NULL AND NOT starts_with(r.cells[h.p_id], 'Total')
),
county_hdr AS (
    SELECT file, list_position(cells, 'Issued Date') AS p_date FROM county_sheet_rows WHERE row_no = 1
),
county AS (
    SELECT r.file,
           CASE WHEN r.cells[h.p_date] IN ('na','n/a','NA','N/A','nan') THEN NULL ELSE trim(r.cells[h.p_date]) END AS issued,
           TRUE AS county_formats
    FROM county_sheet_rows r JOIN county_hdr h USING (file) WHERE r.row_no > 1
),
dated AS (
    SELECT file,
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
    FROM (SELECT * FROM city UNION ALL SELECT * FROM county)
)
SELECT file,
       count(DISTINCT year(d)) AS years,
       CAST(min(year(d)) AS INTEGER) AS first_year,
       count(*) FILTER (WHERE d IS NULL) AS null_dates,
       count(DISTINCT year(d)) = 1 AS single
FROM dated GROUP BY file
