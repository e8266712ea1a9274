-- The columns that came, went or changed between the questionnaire and its relaunch.
WITH cells AS (
    SELECT 'survey_responses' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM survey_responses) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'survey_relaunch', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM survey_relaunch) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
),
typed AS (
    SELECT table_name, column_name, ordinal_position::INT AS position, cell,
        CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(data_type) END AS storage_type,
        nullif(coalesce(try_cast(cell AS DOUBLE), try_cast(cell AS BOOLEAN)::DOUBLE), 'NaN') AS x
    FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
),
profiles AS (
    SELECT table_name, column_name, position, storage_type,
        CASE WHEN storage_type IN ('date', 'timestamp_ntz') THEN 'Temporal'
            WHEN storage_type = 'string' THEN if(bool_or(regexp_matches(lower(cell),
                'malo|regular|bueno|excelente|bajo|medio|alto|primero|segundo|tercero|small|medium|large|low|high')),
                'Categórica-Ordinal', 'Categórica-Nominal')
            WHEN count(x) = 0 THEN 'Numérica (vacía)'
            WHEN bool_and(x = floor(x) AND isfinite(x)) THEN 'Numérica-Discreta'
            ELSE 'Numérica-Continua' END AS variable_type
    FROM typed GROUP BY table_name, column_name, position, storage_type
)
SELECT column_name,
    CASE WHEN a.position IS NULL THEN 'new' WHEN b.position IS NULL THEN 'gone'
        WHEN a.storage_type = b.storage_type AND a.variable_type = b.variable_type THEN 'same'
        ELSE 'changed' END AS status,
    a.position AS old_position, b.position AS new_position,
    a.storage_type AS old_storage_type, b.storage_type AS new_storage_type,
    a.variable_type AS old_variable_type, b.variable_type AS new_variable_type,
    a.storage_type <> b.storage_type AS storage_changed, a.variable_type <> b.variable_type AS variable_changed
FROM (FROM profiles WHERE table_name = 'survey_responses') AS a
FULL JOIN (FROM profiles WHERE table_name = 'survey_relaunch') AS b USING (column_name)
