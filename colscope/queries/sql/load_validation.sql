-- Store the baseline period's profile, and check every later day's load against it.
WITH cells AS (
    SELECT day, column_name, (cid + 1)::INT AS position, type,
        CASE WHEN type = 'VARCHAR' THEN 'text' WHEN type IN ('DATE', 'TIMESTAMP') THEN 'time'
            WHEN type = 'BLOB' THEN 'bytes' WHEN type LIKE 'STRUCT%' OR type LIKE '%]' THEN 'nested'
            ELSE 'number' END AS kind,
        CASE WHEN type NOT IN ('FLOAT', 'DOUBLE') THEN written WHEN written = '-0.0' THEN '0.0'
            WHEN written NOT LIKE '%nan' THEN written END AS cell,
        CASE WHEN type = 'BOOLEAN' THEN (cell = 'true')::DOUBLE WHEN type = 'FLOAT' THEN cell::FLOAT::DOUBLE
            WHEN kind = 'number' THEN cell::DOUBLE END AS x
    FROM (SELECT if(received_at < '2024-07-01', NULL, received_at::DATE) AS day, COLUMNS(['precio', 'cantidad', 'categoria'])::VARCHAR FROM purchases)
        UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(* EXCLUDE (day))))
    JOIN pragma_table_info('purchases') ON name = column_name
),
baseline AS (FROM cells WHERE day IS NULL),
fences AS (
    SELECT column_name, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM baseline WHERE isfinite(x) GROUP BY ALL
),
known AS (SELECT DISTINCT column_name, cell, true AS is_known FROM baseline),
graded AS (
    SELECT day, column_name, count(*) AS row_count, count(cell) AS present_count,
        coalesce(round_even(1e4 * (row_count - present_count) / nullif(row_count, 0), 0) / 100, 0) AS pct,
        CASE WHEN pct = 0 THEN 'OK' WHEN pct < 5 THEN 'BAJO' WHEN pct < 30 THEN 'MEDIO' ELSE 'ALTO' END AS severity,
        count(cell) FILTER (if(kind = 'text', is_known IS NULL, x NOT BETWEEN low_fence - 1e-6 AND high_fence + 1e-6))
            AS unusual_count
    FROM cells LEFT JOIN fences USING (column_name) LEFT JOIN known USING (column_name, cell) GROUP BY day, column_name
)
SELECT own.* EXCLUDE pct,
    (own.severity = usual.severity OR own.pct < usual.pct) AND own.unusual_count * 10 <= own.present_count AS passed
FROM graded AS own JOIN graded AS usual USING (column_name) WHERE usual.day IS NULL AND own.day IS NOT NULL
