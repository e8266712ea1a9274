-- The formats in which the cells of every uploaded spreadsheet column are written.
SELECT column_id, regexp_replace(regexp_replace(cell, '[\pL\pM]+', 'a', 'g'), '[0-9]+', '9', 'g') AS cell_format,
    count(*) AS freq, count(DISTINCT cell) AS distinct_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY column_id) AS share_pct, arg_min(cell, row_no) AS example,
    row_number() OVER (PARTITION BY column_id ORDER BY count(*) DESC, min(row_no)) = 1 AS is_dominant
FROM sheet_cells WHERE cell IS NOT NULL GROUP BY column_id, cell_format
