-- The variable type and missingness grade of each column of the questionnaires.
WITH cells AS (
    SELECT column_name, (cid + 1)::INT AS position, type,
        CASE WHEN type = 'VARCHAR' THEN 'text' WHEN type IN ('DATE', 'TIMESTAMP') THEN 'time'
            WHEN type = 'BLOB' THEN 'bytes' WHEN type LIKE 'STRUCT%' OR type LIKE '%]' THEN 'nested'
            ELSE 'number' END AS kind,
        CASE WHEN type NOT IN ('FLOAT', 'DOUBLE') THEN written WHEN written = '-0.0' THEN '0.0'
            WHEN written NOT LIKE '%nan' THEN written END AS cell,
        CASE WHEN type = 'BOOLEAN' THEN (cell = 'true')::DOUBLE WHEN type = 'FLOAT' THEN cell::FLOAT::DOUBLE
            WHEN kind = 'number' THEN cell::DOUBLE END AS x
    FROM (SELECT COLUMNS(*)::VARCHAR FROM survey_responses)
        UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
    JOIN pragma_table_info('survey_responses') ON name = column_name
),
diagnosis AS (
    SELECT column_name, count(*) AS row_count, count(*) - count(cell) AS missing_count,
        coalesce(round_even(1e4 * missing_count / nullif(row_count, 0), 0) / 100, 0) AS missing_pct,
        CASE WHEN missing_pct = 0 THEN 'OK' WHEN missing_pct < 5 THEN 'BAJO' WHEN missing_pct < 30 THEN 'MEDIO' ELSE 'ALTO' END AS severity,
        CASE WHEN kind = 'time' THEN 'Temporal' WHEN kind = 'nested' THEN 'Compuesta'
            WHEN kind = 'number' AND count(x) = 0 THEN 'Numérica (vacía)'
            WHEN kind = 'number' THEN if(bool_and(x = floor(x) AND isfinite(x)), 'Numérica-Discreta', 'Numérica-Continua')
            WHEN kind = 'text' AND bool_or(regexp_matches(lower(cell),
                'malo|regular|bueno|excelente|bajo|medio|alto|primero|segundo|tercero|small|medium|large|low|high'))
            THEN 'Categórica-Ordinal' ELSE 'Categórica-Nominal' END AS variable_type
    FROM cells GROUP BY column_name, kind
)
SELECT column_name, variable_type, missing_pct, severity FROM diagnosis
