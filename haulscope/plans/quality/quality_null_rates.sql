WITH
-- include: plans/quality/critical_cells.sql
SELECT format('Nulls in {}.{}', table_name, column_name) AS field, count(is_null) AS total,
       count(*) FILTER (is_null) AS null_count,
       (20000 * null_count + total) // nullif(2 * total, 0) / 100 AS null_pct,
       '3-5%' AS target
FROM critical_cells
GROUP BY 1
