-- The questionnaires' columns by their share of missing cells, worst first.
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
counts AS (
    SELECT column_name, position, count(*) - count(cell) AS missing_count,
        coalesce(round_even(1e4 * missing_count / nullif(count(*), 0), 0) / 100, 0) AS missing_pct
    FROM cells GROUP BY column_name, position
)
SELECT * EXCLUDE position, (row_number() OVER (ORDER BY missing_pct DESC, position))::INT AS sort_rank
FROM counts ORDER BY sort_rank
