-- The variable type of every column of the purchases, stores and deliveries, nested ones included.
WITH written AS (
    SELECT 'purchases' AS table_name, column_name, written
    FROM (SELECT COLUMNS(*)::VARCHAR FROM purchases) UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stores' AS table_name, column_name, written
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stores) UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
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
SELECT table_name, column_name,
    CASE WHEN type IN ('DATE', 'TIMESTAMP') THEN 'Temporal' WHEN type LIKE 'STRUCT%' OR type LIKE '%]' THEN 'Compuesta'
        WHEN type = 'VARCHAR' AND bool_or(regexp_matches(lower(cell),
            'malo|regular|bueno|excelente|bajo|medio|alto|primero|segundo|tercero|small|medium|large|low|high'))
        THEN 'Categórica-Ordinal' WHEN type IN ('VARCHAR', 'BLOB') THEN 'Categórica-Nominal'
        WHEN count(cell) = 0 THEN 'Numérica (vacía)'
        WHEN type = 'BOOLEAN' OR bool_and(TRY_CAST(cell AS DOUBLE) % 1 = 0) THEN 'Numérica-Discreta'
        ELSE 'Numérica-Continua' END AS variable_type
FROM cells GROUP BY table_name, column_name, type
