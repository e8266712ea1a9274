-- Placeholders in the purchases and questionnaires, and the grades once they count as missing.
WITH written AS (
    SELECT 'purchases' AS table_name, column_name, written
    FROM (SELECT COLUMNS(*)::VARCHAR FROM purchases) UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'survey_responses' AS table_name, column_name, written
    FROM (SELECT COLUMNS(*)::VARCHAR FROM survey_responses) UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
),
cells AS (
    SELECT table_name, column_name, ordinal_position::INT AS position, data_type AS type,
        CASE WHEN type NOT IN ('FLOAT', 'DOUBLE') THEN written WHEN written = '-0.0' THEN '0.0'
            WHEN written NOT LIKE '%nan' THEN written END AS cell
    FROM written JOIN information_schema.columns USING (table_name, column_name)
),
counts AS (
    SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS missing_count,
        count(*) FILTER (if(type = 'VARCHAR',
            lower(trim(cell, ' ')) IN ('', 'n/a', 'na', 'null', '-', '?', 'sin dato'),
            TRY_CAST(cell AS DOUBLE) = -999)) AS disguised_count,
        coalesce(round_even(1e4 * missing_count / nullif(row_count, 0), 0) / 100, 0) AS plain,
        coalesce(round_even(1e4 * (missing_count + disguised_count) / nullif(row_count, 0), 0) / 100, 0) AS total
    FROM cells GROUP BY table_name, column_name
)
SELECT * EXCLUDE (plain, total),
    CASE WHEN plain = 0 THEN 'OK' WHEN plain < 5 THEN 'BAJO' WHEN plain < 30 THEN 'MEDIO' ELSE 'ALTO' END AS severity_before,
    CASE WHEN total = 0 THEN 'OK' WHEN total < 5 THEN 'BAJO' WHEN total < 30 THEN 'MEDIO' ELSE 'ALTO' END AS severity_after
FROM counts
