-- Per source and year: permits, permits with no placed row, unplaced rows, and the dwellings of unplaced permits.
WITH per AS (
    SELECT source, year, permit_number,
           bool_or(notes IS NOT NULL) AS placed,
           count(*) FILTER (WHERE notes IS NULL) AS unplaced_rows,
           sum(DISTINCT dwellings) AS dw
    FROM located_notes GROUP BY source, year, permit_number
)
SELECT source, year, count(*) AS permits,
       count(*) FILTER (WHERE NOT placed) AS unlocated_permits,
       sum(unplaced_rows) AS unlocated_rows,
       coalesce(sum(dw) FILTER (WHERE NOT placed), 0) AS unlocated_dwellings
FROM per GROUP BY source, year
