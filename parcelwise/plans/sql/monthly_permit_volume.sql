-- Permits, rows and dwellings per source and month of first issue.
WITH per AS (
    SELECT source, year, permit_number, count(*) AS n_rows, sum(DISTINCT dwellings) AS dw,
           min(permit_issued_date) AS first_date
    FROM permits GROUP BY source, year, permit_number
)
SELECT source, year, date_trunc('month', first_date)::DATE AS month, count(*) AS permits, sum(n_rows) AS rows,
       sum(dw) AS sum_dwellings
FROM per GROUP BY source, year, date_trunc('month', first_date)::DATE
