-- How heavy the tails of each numeric column of the questionnaires are, in one pass.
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
numbers AS (FROM cells WHERE kind = 'number'),
shifted AS (SELECT column_name, x, x - median(x) OVER (PARTITION BY column_name) AS shift FROM numbers),
centred AS (SELECT column_name, x, shift - avg(shift) OVER (PARTITION BY column_name) AS d FROM shifted),
stats AS (
    SELECT column_name, count(x) AS n,
        min(x) AS min_value, max(x) AS max_value, nullif(max(x) - min(x), 'NaN') AS value_range,
        nullif(sum(d ^ 2) / nullif(n - 1, 0), 'NaN') AS variance, sqrt(variance) AS stddev,
        CASE WHEN variance > 0 THEN avg(d ^ 3) / avg(d ^ 2) ^ 1.5 END AS g1,
        CASE WHEN variance > 0 THEN avg(d ^ 4) / avg(d ^ 2) ^ 2 - 3 END AS g2,
        round(if(n > 2, g1 * sqrt(n * (n - 1)) / (n - 2), g1), 11) AS skewness,
        round(if(n > 3, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)), g2), 11) AS kurtosis
    FROM centred GROUP BY column_name
)
SELECT column_name, n AS value_count, round(kurtosis, 4) AS kurtosis,
    CASE WHEN n = 0 THEN NULL WHEN stats.kurtosis > 0 THEN 'Leptocúrtica (colas pesadas)'
        WHEN stats.kurtosis < 0 THEN 'Platicúrtica (colas ligeras)' ELSE 'Mesocúrtica (≈ normal)' END AS kurtosis_label
FROM stats
