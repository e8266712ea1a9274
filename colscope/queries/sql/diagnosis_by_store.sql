-- Missingness grades per store, to find the stores behind the gaps in the purchases.
WITH cells AS (
    SELECT store, column_name, (cid + 1)::INT AS position, type,
        CASE WHEN type = 'VARCHAR' THEN 'text' WHEN type IN ('DATE', 'TIMESTAMP') THEN 'time'
            WHEN type = 'BLOB' THEN 'bytes' WHEN type LIKE 'STRUCT%' OR type LIKE '%]' THEN 'nested'
            ELSE 'number' END AS kind,
        CASE WHEN type NOT IN ('FLOAT', 'DOUBLE') THEN written WHEN written = '-0.0' THEN '0.0'
            WHEN written NOT LIKE '%nan' THEN written END AS cell,
        CASE WHEN type = 'BOOLEAN' THEN (cell = 'true')::DOUBLE WHEN type = 'FLOAT' THEN cell::FLOAT::DOUBLE
            WHEN kind = 'number' THEN cell::DOUBLE END AS x
    FROM (SELECT store_id AS store, COLUMNS(['buyer_id', 'precio', 'cantidad', 'satisfaccion', 'categoria', 'fecha'])::VARCHAR FROM purchases)
        UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(* EXCLUDE (store))))
    JOIN pragma_table_info('purchases') ON name = column_name
),
graded AS (
    SELECT store AS store_id, column_name, grouping(store) = 1 AS overall,
        count(*) AS row_count, count(*) - count(cell) AS missing_count,
        coalesce(round_even(1e4 * missing_count / nullif(row_count, 0), 0) / 100, 0) AS missing_pct,
        CASE WHEN missing_pct = 0 THEN 'OK' WHEN missing_pct < 5 THEN 'BAJO' WHEN missing_pct < 30 THEN 'MEDIO' ELSE 'ALTO' END AS severity
    FROM cells GROUP BY GROUPING SETS ((store, column_name), (column_name))
)
SELECT own.* EXCLUDE overall, whole.severity AS table_severity,
    own.severity <> whole.severity AND own.missing_pct > whole.missing_pct AS worse
FROM graded AS own JOIN graded AS whole USING (column_name) WHERE whole.overall AND NOT own.overall
