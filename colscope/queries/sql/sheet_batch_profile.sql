-- Type and profile the columns of all uploaded spreadsheets in one run.
WITH texts AS (SELECT column_id, row_no AS seen, nullif(trim(cell, ' '), '') AS value FROM sheet_cells),
counted AS (
    SELECT column_id, value, count(*) AS cells, count(value) AS freq, min(seen) AS seen,
        max(count(value)) OVER (PARTITION BY column_id) AS top_count
    FROM texts GROUP BY column_id, value
),
tops AS (SELECT column_id, first(value ORDER BY freq DESC, seen) AS top_value, top_count FROM counted GROUP BY ALL),
figures AS (
    SELECT column_id, count(*) AS cells, count(value) AS present, count(DISTINCT value) AS different,
        bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) AS all_numbers,
        bool_and(regexp_full_match(value, '-?[0-9]+(\.0+)?')) AS all_whole,
        bool_and(coalesce(value IN (TRY_CAST(value AS DATE)::VARCHAR, TRY_CAST(value AS TIMESTAMP_S)::VARCHAR)
            AND length(value) IN (10, 19), value IS NULL)) AS all_times,
        bool_or(regexp_matches(lower(value),
            'malo|regular|bueno|excelente|bajo|medio|alto|primero|segundo|tercero|small|medium|large|low|high')) AS ordinal,
        median(TRY_CAST(value AS DOUBLE)) AS middle
    FROM texts GROUP BY column_id
)
SELECT column_id, sheet_id,
    CASE WHEN coalesce(present, 0) = 0 THEN 'Numérica (vacía)' WHEN all_whole THEN 'Numérica-Discreta'
        WHEN all_numbers THEN 'Numérica-Continua' WHEN all_times THEN 'Temporal'
        WHEN ordinal THEN 'Categórica-Ordinal' ELSE 'Categórica-Nominal' END AS variable_type,
    coalesce(cells, 0) AS row_count, coalesce(cells - present, 0) AS missing_count,
    coalesce(different, 0) AS distinct_count, top_value, coalesce(top_count, 0) AS top_count,
    CASE WHEN all_numbers THEN middle END AS median
FROM sheet_columns LEFT JOIN figures USING (column_id) LEFT JOIN tops USING (column_id)
