-- How strongly the gaps of each two columns of the questionnaires coincide.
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
)
SELECT a.column_name AS column_a, b.column_name AS column_b,
    count(*) - count(a.cell) AS missing_a, count(*) - count(b.cell) AS missing_b,
    count(*) FILTER (a.cell IS NULL AND b.cell IS NULL) AS missing_both,
    missing_both / (missing_a + missing_b - missing_both) AS overlap,
    missing_both * count(*) / (missing_a * missing_b) AS lift
FROM cells AS a JOIN cells AS b ON a.response = b.response AND a.position < b.position
GROUP BY column_a, column_b HAVING least(missing_a, missing_b, count(a.cell), count(b.cell)) > 0
