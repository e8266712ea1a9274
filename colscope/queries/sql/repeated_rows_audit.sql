-- Exact repeats and conflicting rows under the supposed key of three tables.
WITH keyed AS (
    SELECT 'purchases' AS table_name, count(*) AS copies, count(DISTINCT purchases) AS variants
    FROM purchases GROUP BY purchase_id
    UNION ALL
    SELECT 'meter_readings', count(*), count(DISTINCT meter_readings) FROM meter_readings GROUP BY meter_id, read_at
    UNION ALL
    SELECT 'lineitem', count(*), count(DISTINCT lineitem) FROM lineitem GROUP BY l_orderkey, l_linenumber
)
SELECT table_name, sum(copies)::BIGINT AS row_count, sum(variants)::BIGINT AS distinct_rows, count(*) AS distinct_keys,
    count(*) FILTER (copies > 1) AS repeated_keys, count(*) FILTER (variants > 1) AS conflicting_keys,
    max(copies) AS max_rows_per_key
FROM keyed GROUP BY table_name
