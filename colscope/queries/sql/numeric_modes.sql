-- All modes of every numeric column of the questionnaires, in words.
WITH cells AS (
    SELECT seen, column_name, (cid + 1)::INT AS position, type,
        CASE WHEN type = 'VARCHAR' THEN 'text' WHEN type IN ('DATE', 'TIMESTAMP') THEN 'time'
            WHEN type = 'BLOB' THEN 'bytes' WHEN type LIKE 'STRUCT%' OR type LIKE '%]' THEN 'nested'
            ELSE 'number' END AS kind,
        CASE WHEN type NOT IN ('FLOAT', 'DOUBLE') THEN written WHEN written = '-0.0' THEN '0.0'
            WHEN written NOT LIKE '%nan' THEN written END AS cell,
        CASE WHEN type = 'BOOLEAN' THEN (cell = 'true')::DOUBLE WHEN type = 'FLOAT' THEN cell::FLOAT::DOUBLE
            WHEN kind = 'number' THEN cell::DOUBLE END AS x
    FROM (SELECT response_id AS seen, COLUMNS(*)::VARCHAR FROM survey_responses)
        UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(* EXCLUDE (seen))))
    JOIN pragma_table_info('survey_responses') ON name = column_name
),
counted AS (
    SELECT column_name, count(*) AS freq, min(seen) AS seen,
        CASE WHEN kind = 'time' THEN replace(strftime(cell::TIMESTAMP, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')
            WHEN type = 'BOOLEAN' THEN x::INT::VARCHAR WHEN kind = 'number' THEN replace(cell, 'inf', 'Infinity')
            ELSE cell END AS shown
    FROM cells WHERE cell IS NOT NULL GROUP BY ALL
),
modes AS (
    SELECT column_name, max(freq) AS top_count, count(*) AS k, arg_min(shown, seen) AS top_value,
        CASE WHEN k = 1 THEN top_value WHEN k > 5 THEN 'Multimodal (' || k || ' modas)'
            ELSE if(k > 3, 'Trimodal: [', 'Bimodal: [') || string_agg(shown, ', ' ORDER BY seen) || ']' END AS worded
    FROM (FROM counted QUALIFY freq = max(freq) OVER (PARTITION BY column_name)) GROUP BY column_name
)
SELECT column_name, coalesce(top_count, 0) AS top_count, coalesce(k, 0) AS mode_count, worded AS mode_label
FROM (SELECT DISTINCT column_name FROM cells WHERE kind = 'number') LEFT JOIN modes USING (column_name)
