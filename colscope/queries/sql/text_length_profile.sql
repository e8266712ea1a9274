-- The lengths of every text column of three tables, to find blank, padded and oversized values.
WITH written AS (
    SELECT 'purchases' AS table_name, column_name, written
    FROM (SELECT COLUMNS(*)::VARCHAR FROM purchases) UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'survey_responses' AS table_name, column_name, written
    FROM (SELECT COLUMNS(*)::VARCHAR FROM survey_responses) UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'deliveries' AS table_name, column_name, written
    FROM (SELECT COLUMNS(*)::VARCHAR FROM deliveries) UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
),
cells AS (
    SELECT table_name, column_name, ordinal_position::INT AS position, data_type AS type,
        CASE WHEN type NOT IN ('FLOAT', 'DOUBLE') THEN written WHEN written = '-0.0' THEN '0.0'
            WHEN written NOT LIKE '%nan' THEN written END AS cell
    FROM written JOIN information_schema.columns USING (table_name, column_name)
)
SELECT table_name, column_name, count(cell) AS present_count,
    min(length(cell))::INT AS min_length, max(length(cell))::INT AS max_length,
    avg(length(cell)) AS mean_length, median(length(cell)) AS median_length,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
    count(*) FILTER (trim(cell, ' ') NOT IN ('', cell)) AS padded_count,
    count(*) FILTER (regexp_matches(cell, '[^[:ascii:]]')) AS non_ascii_count
FROM cells WHERE type = 'VARCHAR' GROUP BY ALL
