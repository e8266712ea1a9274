-- The profile store of six tables, from a run that ends after three and one that carries on.
WITH written AS (
    SELECT 'customer' AS table_name, column_name, written
    FROM (SELECT COLUMNS(*)::VARCHAR FROM customer) UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'orders' AS table_name, column_name, written
    FROM (SELECT COLUMNS(*)::VARCHAR FROM orders) UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'lineitem' AS table_name, column_name, written
    FROM (SELECT COLUMNS(*)::VARCHAR FROM lineitem) UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'events' AS table_name, column_name, written
    FROM (SELECT COLUMNS(*)::VARCHAR FROM events) UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'purchases' AS table_name, column_name, written
    FROM (SELECT COLUMNS(*)::VARCHAR FROM purchases) UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'meter_readings' AS table_name, column_name, written
    FROM (SELECT COLUMNS(*)::VARCHAR FROM meter_readings) UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
),
cells AS (
    SELECT table_name, column_name, ordinal_position::INT AS position, data_type AS type,
        CASE WHEN type NOT IN ('FLOAT', 'DOUBLE') THEN written WHEN written = '-0.0' THEN '0.0'
            WHEN written NOT LIKE '%nan' THEN written END AS cell
    FROM written JOIN information_schema.columns USING (table_name, column_name)
),
counted AS (
    SELECT table_name, column_name, position, cell, count(*) AS freq,
        CASE WHEN type = 'BOOLEAN' THEN (cell = 'true')::DOUBLE
            WHEN type NOT IN ('VARCHAR', 'DATE', 'TIMESTAMP') AND cell NOT LIKE '%inf' THEN cell::DOUBLE END AS x
    FROM cells GROUP BY ALL
)
SELECT table_name, column_name, position,
    sum(freq)::BIGINT AS row_count, coalesce(sum(freq) FILTER (cell IS NULL), 0)::BIGINT AS missing_count,
    count(cell) AS distinct_count, coalesce(max(freq) FILTER (cell IS NOT NULL), 0) AS top_count,
    min(x) AS min_value, sum(x * freq) / sum(freq) FILTER (x IS NOT NULL) AS mean, max(x) AS max_value
FROM counted GROUP BY ALL
