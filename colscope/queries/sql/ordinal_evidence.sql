-- The keyword hits that make text columns of the purchases and questionnaires ordinal.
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
keywords AS (
    SELECT unnest(string_split(
        'malo|regular|bueno|excelente|bajo|medio|alto|primero|segundo|tercero|small|medium|large|low|high', '|')) AS keyword
)
SELECT table_name, column_name, keyword, count(*) AS hit_rows, count(DISTINCT cell) AS hit_values,
    count(*) FILTER (trim(lower(cell), ' ') = keyword) AS whole_rows
FROM cells JOIN keywords ON contains(lower(cell), keyword) WHERE type = 'VARCHAR' GROUP BY ALL
