WITH
-- include: plans/all_cells.sql
,
-- include: plans/quality/expected_rows.sql
SELECT table_name, count(DISTINCT row_id) AS rows_exported, count(row_id) - count(cell) AS null_values,
       ifnull(sum(length(cell)) FILTER (data_type = 'VARCHAR'), 0)::BIGINT AS text_chars,
       expected AS target_rows, if(rows_exported >= 0.95 * expected, 'OK', 'LOW') AS status
FROM expected_rows LEFT JOIN all_cells USING (table_name)
GROUP BY table_name, expected
