-- Box-plot figures of the price per product group and channel.
WITH prices AS (SELECT [categoria, canal] AS grp, precio AS x FROM purchases WHERE isfinite(precio)),
fences AS (
    SELECT grp, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM prices WHERE isfinite(x) GROUP BY ALL
)
SELECT grp[1] AS categoria, grp[2] AS canal, count(*) AS value_count,
    min(x) FILTER (x >= low_fence - 1e-6) AS low_whisker, q1, median, q3,
    max(x) FILTER (x <= high_fence + 1e-6) AS high_whisker,
    count(*) FILTER (x < low_fence - 1e-6) AS low_outliers, count(*) FILTER (x > high_fence + 1e-6) AS high_outliers
FROM prices JOIN fences USING (grp) GROUP BY ALL
