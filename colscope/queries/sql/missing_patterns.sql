-- Which combinations of questions are left open together, and how often.
WITH cells AS (
    SELECT response, column_name, (cid + 1)::INT AS position, type,
        CASE WHEN type = 'VARCHAR' THEN 'text' WHEN type IN ('DATE', 'TIMESTAMP') THEN 'time'
            WHEN type = 'BLOB' THEN 'bytes' WHEN type LIKE 'STRUCT%' OR type LIKE '%]' THEN 'nested'
            ELSE 'number' END AS kind,
        CASE WHEN type NOT IN ('FLOAT', 'DOUBLE') THEN written WHEN written = '-0.0' THEN '0.0'
            WHEN written NOT LIKE '%nan' THEN written END AS cell,
        CASE WHEN type = 'BOOLEAN' THEN (cell = 'true')::DOUBLE WHEN type = 'FLOAT' THEN cell::FLOAT::DOUBLE
            WHEN kind = 'number' THEN cell::DOUBLE END AS x
    FROM (SELECT response_id AS response, COLUMNS(*)::VARCHAR FROM survey_responses)
        UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(* EXCLUDE (response))))
    JOIN pragma_table_info('survey_responses') ON name = column_name
),
patterns AS (
    SELECT response, string_agg(if(cell IS NULL, '1', '0'), '' ORDER BY position) AS pattern,
        (count(*) - count(cell))::INT AS missing_columns
    FROM cells GROUP BY response
)
SELECT pattern, missing_columns, count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER () AS row_pct,
    min(response) AS first_response_id
FROM patterns GROUP BY pattern, missing_columns
