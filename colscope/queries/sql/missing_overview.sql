-- The size and the overall share of missing cells of six tables.
WITH written AS (
    SELECT 'purchases' AS table_name, column_name, written
    FROM (SELECT COLUMNS(*)::VARCHAR FROM purchases) UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'purchase_changes' AS table_name, column_name, written
    FROM (SELECT COLUMNS(*)::VARCHAR FROM purchase_changes) UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'survey_responses' AS table_name, column_name, written
    FROM (SELECT COLUMNS(*)::VARCHAR FROM survey_responses) UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'meter_readings' AS table_name, column_name, written
    FROM (SELECT COLUMNS(*)::VARCHAR FROM meter_readings) UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'deliveries' AS table_name, column_name, written
    FROM (SELECT COLUMNS(*)::VARCHAR FROM deliveries) UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stores' AS table_name, column_name, written
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stores) UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
),
cells AS (
    SELECT table_name, column_name, ordinal_position::INT AS position, data_type AS type,
        CASE WHEN type NOT IN ('FLOAT', 'DOUBLE') THEN written WHEN written = '-0.0' THEN '0.0'
            WHEN written NOT LIKE '%nan' THEN written END AS cell
    FROM written JOIN information_schema.columns USING (table_name, column_name)
)
SELECT table_name, count(*) FILTER (position = 1) AS row_count, max(position) AS column_count, count(*) AS cell_count,
    count(*) - count(cell) AS missing_cells,
    coalesce(round_even(1e4 * missing_cells / nullif(cell_count, 0), 0) / 100, 0) AS missing_pct
FROM cells GROUP BY table_name
