-- Each questionnaire's missingness grade and the measures in which it is an outlier.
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
measures AS (FROM cells WHERE column_name IN ('age', 'household', 'income', 'spend', 'visits', 'duration_s', 'score')),
fences AS (
    SELECT column_name, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM measures WHERE isfinite(x) GROUP BY ALL
),
flags AS (
    SELECT response, (count(*) - count(cell))::INT AS missing_cells,
        coalesce(round_even(1e4 * missing_cells / nullif(count(*), 0), 0) / 100, 0) AS pct,
        coalesce(list(column_name ORDER BY position) FILTER (x NOT BETWEEN low_fence - 1e-6 AND high_fence + 1e-6), [])
            AS outlier_columns
    FROM cells LEFT JOIN fences USING (column_name) GROUP BY response
)
SELECT response AS response_id, missing_cells,
    CASE WHEN pct = 0 THEN 'OK' WHEN pct < 5 THEN 'BAJO' WHEN pct < 30 THEN 'MEDIO' ELSE 'ALTO' END AS severity,
    outlier_columns
FROM flags
