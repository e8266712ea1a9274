-- The stored profile per day of purchase, after taking in the purchases quarter by quarter.
WITH once AS (SELECT DISTINCT ON (purchase_id) * FROM purchases),
cells AS (
    SELECT day, column_name, (cid + 1)::INT AS position, type,
        CASE WHEN type = 'VARCHAR' THEN 'text' WHEN type IN ('DATE', 'TIMESTAMP') THEN 'time'
            WHEN type = 'BLOB' THEN 'bytes' WHEN type LIKE 'STRUCT%' OR type LIKE '%]' THEN 'nested'
            ELSE 'number' END AS kind,
        CASE WHEN type NOT IN ('FLOAT', 'DOUBLE') THEN written WHEN written = '-0.0' THEN '0.0'
            WHEN written NOT LIKE '%nan' THEN written END AS cell,
        CASE WHEN type = 'BOOLEAN' THEN (cell = 'true')::DOUBLE WHEN type = 'FLOAT' THEN cell::FLOAT::DOUBLE
            WHEN kind = 'number' THEN cell::DOUBLE END AS x
    FROM (SELECT fecha::DATE AS day, COLUMNS(['precio', 'cantidad', 'categoria'])::VARCHAR FROM once)
        UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(* EXCLUDE (day))))
    JOIN pragma_table_info('purchases') ON name = column_name
)
SELECT day, column_name, count(*) AS row_count, count(*) - count(cell) AS missing_count,
    count(DISTINCT cell) AS distinct_count, median(x) FILTER (isfinite(x)) AS median
FROM cells GROUP BY ALL
