-- How far each purchase amount's distribution moved since the baseline period.
WITH numbers AS (
    SELECT received_at < '2024-07-01' AS in_baseline, unnest(['precio', 'cantidad', 'descuento']) AS column_name,
        nullif(unnest([precio::DOUBLE, cantidad::DOUBLE, descuento::DOUBLE]), 'NaN') AS x
    FROM purchases
),
finite AS (SELECT column_name, in_baseline, CASE WHEN isfinite(x) THEN x END AS x FROM numbers),
steps AS (
    SELECT column_name,
        count(x) FILTER (in_baseline) OVER whole AS base_count, count(x) FILTER (NOT in_baseline) OVER whole AS current_count,
        count(x) FILTER (in_baseline) OVER so_far AS base, count(x) FILTER (NOT in_baseline) OVER so_far AS later
    FROM finite WINDOW whole AS (PARTITION BY column_name), so_far AS (PARTITION BY column_name ORDER BY x)
)
SELECT column_name, base_count, current_count,
    max(abs(base / nullif(base_count, 0) - later / nullif(current_count, 0))) AS distance
FROM steps GROUP BY ALL
