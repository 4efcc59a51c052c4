-- Per column, the rows on which "earlier" and "later" differ. Their first column is the key.
WITH a AS (
    FROM (SELECT #1 AS id, CAST(COLUMNS(*) AS VARCHAR) FROM earlier)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id))))
), b AS (
    FROM (SELECT #1 AS id, CAST(COLUMNS(*) AS VARCHAR) FROM later)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id))))
), cells AS (
    SELECT column_name, a.id = b.id AS shared, a.value IS DISTINCT FROM b.value AS differs
    FROM a FULL JOIN b USING (id, column_name)
), listed AS (
    SELECT column_name, row_number() OVER () = 1 AS is_key FROM (DESCRIBE FROM earlier)
)
SELECT column_name,
       count(differs) FILTER (is_key OR shared) AS compared_rows,
       count(*) FILTER ((is_key OR shared) AND differs) AS differing_rows
FROM listed LEFT JOIN cells USING (column_name)
GROUP BY column_name
