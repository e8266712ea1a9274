-- Write the purchases with price and quantity pulled in to their fences, and report the effect.
WITH numbers AS (
    SELECT unnest(['precio', 'cantidad']) AS column_name,
        nullif(unnest([precio::DOUBLE, cantidad::DOUBLE]), 'NaN') AS x
    FROM purchases
),
finite AS (SELECT column_name, CASE WHEN isfinite(x) THEN x END AS x FROM numbers),
fences AS (
    SELECT column_name, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM numbers WHERE isfinite(x) GROUP BY ALL
),
capped AS (
    SELECT *, CASE WHEN x < low_fence - 1e-6 THEN low_fence WHEN x > high_fence + 1e-6 THEN high_fence ELSE x END AS y
    FROM finite LEFT JOIN fences USING (column_name)
)
SELECT column_name, count(x) AS value_count, low_fence, high_fence,
    count(*) FILTER (x < y) AS capped_low, count(*) FILTER (x > y) AS capped_high,
    avg(x) AS mean_before, avg(y) AS mean_after, stddev_samp(x) AS stddev_before, stddev_samp(y) AS stddev_after
FROM capped GROUP BY ALL
