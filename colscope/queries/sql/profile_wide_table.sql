-- Write the full profile of the questionnaires, consenting to their width, and return its figures.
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
placed AS (
    SELECT column_name, x, quantile_cont(x, 0.25) OVER whole AS q1, nullif(median(x) OVER whole, 'NaN') AS median,
        quantile_cont(x, 0.75) OVER whole AS q3
    FROM cells WINDOW whole AS (PARTITION BY column_name)
),
centred AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence,
        x - median - avg(x - median) OVER (PARTITION BY column_name) AS d
    FROM placed
),
stats AS (
    SELECT column_name, q1, median, q3, q3 - q1 AS iqr, low_fence, high_fence, count(x) AS n,
        min(x) AS min_value, max(x) AS max_value, max(x) - min(x) AS value_range, nullif(avg(x), 'NaN') AS mean,
        100 * count(*) FILTER (x NOT BETWEEN low_fence AND high_fence) / nullif(n, 0) AS outlier_pct,
        bool_and(x = floor(x) AND isfinite(x)) AS all_whole,
        nullif(sum(d ^ 2) / nullif(n - 1, 0), 'NaN') AS variance, sqrt(variance) AS stddev,
        CASE WHEN variance > 0 THEN avg(d ^ 3) / avg(d ^ 2) ^ 1.5 END AS g1,
        CASE WHEN variance > 0 THEN avg(d ^ 4) / avg(d ^ 2) ^ 2 - 3 END AS g2,
        round(if(n > 2, g1 * sqrt(n * (n - 1)) / (n - 2), g1), 11) AS skewness,
        round(if(n > 3, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)), g2), 11) AS kurtosis
    FROM centred GROUP BY column_name, q1, median, q3, low_fence, high_fence
),
counts AS (
    SELECT column_name, position,
        sum(freq)::BIGINT AS row_count, coalesce(sum(freq) FILTER (cell IS NULL), 0)::BIGINT AS missing_count,
        count(cell) AS distinct_count, coalesce(max(freq) FILTER (cell IS NOT NULL), 0) AS top_count
    FROM (SELECT column_name, position, cell, count(*) AS freq FROM cells GROUP BY ALL) GROUP BY ALL
)
SELECT counts.*,
    round(min_value, 4) AS min_value, round(q1, 4) AS q1, round(median, 4) AS median,
    round(q3, 4) AS q3, round(max_value, 4) AS max_value, round(mean, 4) AS mean,
    round(stddev, 4) AS stddev, round(low_fence, 4) AS low_fence, round(high_fence, 4) AS high_fence,
    round_even(round(100 * outlier_pct, 9), 0) / 100 AS outlier_pct, round(skewness, 4) AS skewness, round(kurtosis, 4) AS kurtosis
FROM counts JOIN stats USING (column_name)
