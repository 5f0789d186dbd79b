-- Rows, blank rows, missing values and repeats per export, month and column.
SELECT export_kind, period, column_name, count(*) AS n_rows,
       count(*) FILTER (is_blank) AS n_blank_rows, count(*) - count(cell) AS n_missing,
       count(*) - count(DISTINCT (shop_id, cell)) AS n_surplus
FROM (
    SELECT *, count(cell) OVER (PARTITION BY export_kind, src_row) = 0 AS is_blank
    FROM export_cells
)
GROUP BY export_kind, period, column_name
