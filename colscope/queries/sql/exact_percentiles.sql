-- The exact percentile curves of four money columns in three tables.
WITH numbers AS (
    SELECT 'purchases' AS table_name, 'precio' AS column_name, precio AS x FROM purchases
    UNION ALL SELECT 'purchases', 'descuento', descuento::DOUBLE FROM purchases
    UNION ALL SELECT 'events', 'value', value FROM events
    UNION ALL SELECT 'lineitem', 'l_extendedprice', l_extendedprice FROM lineitem
),
sorted AS (SELECT table_name, column_name, list(x ORDER BY x) AS xs FROM numbers WHERE isfinite(x) GROUP BY ALL),
places AS (
    SELECT *, (len(xs) - 1) * "percent" / 100 AS place, xs[floor(place)::INT + 1] AS low, xs[ceil(place)::INT + 1] AS high
    FROM (SELECT *, unnest(range(101))::INT AS "percent" FROM sorted)
)
SELECT table_name, column_name, "percent", low + (high - low) * (place - floor(place)) AS value FROM places
