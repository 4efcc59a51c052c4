-- The null and blank values in each column of "source".
WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM source)
    UNPIVOT INCLUDE NULLS (cell FOR cell_column IN (COLUMNS(*)))
)
SELECT column_name, count(cell_column) AS row_count, row_count - count(cell) AS null_rows,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_rows, null_rows = 0 AS passed
FROM (DESCRIBE FROM source) LEFT JOIN cells ON cell_column = column_name
GROUP BY column_name
