-- Merge the corrections into the purchases, and show the profile before and after.
WITH original AS (SELECT DISTINCT purchase_id, precio, cantidad, satisfaccion, categoria, fecha FROM purchases),
deciding AS (
    FROM purchase_changes WHERE op IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY changed_at DESC, change_id DESC) = 1
),
stages AS (
    SELECT 'before' AS stage, * FROM original
    UNION ALL SELECT 'after', * FROM original ANTI JOIN deciding USING (purchase_id)
    UNION ALL SELECT 'after', purchase_id, precio, cantidad, satisfaccion, categoria, fecha FROM deciding WHERE op <> 'D'
),
cells AS (
    SELECT stage, column_name, (cid + 1)::INT AS position, type,
        CASE WHEN type = 'VARCHAR' THEN 'text' WHEN type IN ('DATE', 'TIMESTAMP') THEN 'time'
            WHEN type = 'BLOB' THEN 'bytes' WHEN type LIKE 'STRUCT%' OR type LIKE '%]' THEN 'nested'
            ELSE 'number' END AS kind,
        CASE WHEN type NOT IN ('FLOAT', 'DOUBLE') THEN written WHEN written = '-0.0' THEN '0.0'
            WHEN written NOT LIKE '%nan' THEN written END AS cell,
        CASE WHEN type = 'BOOLEAN' THEN (cell = 'true')::DOUBLE WHEN type = 'FLOAT' THEN cell::FLOAT::DOUBLE
            WHEN kind = 'number' THEN cell::DOUBLE END AS x
    FROM (SELECT stage, COLUMNS(['precio', 'cantidad', 'satisfaccion', 'categoria', 'fecha'])::VARCHAR FROM stages)
        UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(* EXCLUDE (stage))))
    JOIN pragma_table_info('purchases') ON name = column_name
)
SELECT stage, column_name, count(*) AS row_count, count(*) - count(cell) AS missing_count,
    count(DISTINCT cell) AS distinct_count,
    avg(x) FILTER (isfinite(x)) AS mean, median(x) FILTER (isfinite(x)) AS median
FROM cells GROUP BY ALL
