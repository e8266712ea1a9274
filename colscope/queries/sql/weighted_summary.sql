-- The price per unit sold in each channel: a purchase counts as often as its quantity.
WITH units AS (
    SELECT [canal] AS grp, precio AS x, unnest(range(cantidad)) AS unit
    FROM purchases WHERE isfinite(precio) AND cantidad > 0
),
fences AS (
    SELECT grp, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM units WHERE isfinite(x) GROUP BY ALL
)
SELECT grp[1] AS canal, count(*) AS unit_count, avg(x) AS mean, stddev_samp(x) AS stddev, q1, median, q3,
    count(*) FILTER (x NOT BETWEEN low_fence - 1e-6 AND high_fence + 1e-6) AS outlier_units
FROM units JOIN fences USING (grp) GROUP BY ALL
