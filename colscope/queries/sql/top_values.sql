-- The ten most frequent answers in every text column of the questionnaires.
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
    SELECT column_name, cell AS value, count(*) AS freq, min(seen) AS seen
    FROM cells WHERE kind = 'text' AND cell IS NOT NULL GROUP BY ALL
)
SELECT column_name, (row_number() OVER ranking)::INT AS top_rank, value, freq,
    round_even(1e4 * freq / sum(freq) OVER whole, 0) / 100 AS share_pct,
    round_even(1e4 * sum(freq) OVER ranking / sum(freq) OVER whole, 0) / 100 AS cumulative_pct
FROM counted
WINDOW whole AS (PARTITION BY column_name), ranking AS (PARTITION BY column_name ORDER BY freq DESC, seen)
QUALIFY top_rank <= 10
