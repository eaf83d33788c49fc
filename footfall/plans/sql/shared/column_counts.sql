-- Each column of {source} with its rows, nulls and distinct values.
SELECT
    '{source}' AS table_name, column_name, count(*) AS n_rows,
    count(*) - count(cell) AS n_null, count(DISTINCT cell) AS n_distinct
FROM (SELECT COLUMNS(*)::VARCHAR FROM {source})
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
