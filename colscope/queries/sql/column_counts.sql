-- Storage types and base counts of the deliveries, and which of their columns could be keys.
WITH cells AS (
    SELECT column_name, (cid + 1)::INT AS position, type,
        CASE WHEN type = 'VARCHAR' THEN 'text' WHEN type IN ('DATE', 'TIMESTAMP') THEN 'time'
            WHEN type = 'BLOB' THEN 'bytes' WHEN type LIKE 'STRUCT%' OR type LIKE '%]' THEN 'nested'
            ELSE 'number' END AS kind,
        CASE WHEN type NOT IN ('FLOAT', 'DOUBLE') THEN written WHEN written = '-0.0' THEN '0.0'
            WHEN written NOT LIKE '%nan' THEN written END AS cell,
        CASE WHEN type = 'BOOLEAN' THEN (cell = 'true')::DOUBLE WHEN type = 'FLOAT' THEN cell::FLOAT::DOUBLE
            WHEN kind = 'number' THEN cell::DOUBLE END AS x
    FROM (SELECT COLUMNS(*)::VARCHAR FROM deliveries)
        UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
    JOIN pragma_table_info('deliveries') ON name = column_name
)
SELECT column_name, position,
    lower(type).replace('"', '').replace('varchar', 'string').replace('integer', 'int').replace('blob', 'binary')
        .replace(', ', ',').translate(' ()', ':<>').regexp_replace('(.*)\[\]', 'array<\1>') AS storage_type,
    count(*) AS row_count, count(cell) AS present_count, row_count - present_count AS missing_count,
    coalesce(round_even(1e4 * missing_count / nullif(row_count, 0), 0) / 100, 0) AS missing_pct,
    if(kind = 'nested', NULL, count(DISTINCT cell)) AS distinct_count,
    coalesce(distinct_count = row_count, false) AS is_key
FROM cells GROUP BY column_name, position, type, kind
