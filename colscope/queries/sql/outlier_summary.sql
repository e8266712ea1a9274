-- The fences of each purchase amount, and how many values lie beyond each.
WITH numbers AS (
    SELECT unnest(['precio', 'cantidad', 'descuento']) AS column_name,
        nullif(unnest([precio::DOUBLE, cantidad::DOUBLE, descuento::DOUBLE]), 'NaN') AS x
    FROM purchases
),
fences AS (
    SELECT column_name, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM numbers WHERE isfinite(x) GROUP BY ALL
)
SELECT column_name, count(x) AS value_count, low_fence, high_fence,
    count(*) FILTER (x < low_fence - 1e-6) AS low_outliers, count(*) FILTER (x > high_fence + 1e-6) AS high_outliers,
    round_even(10000 * (low_outliers + high_outliers) / nullif(value_count, 0), 0) / 100 AS outlier_pct
FROM numbers LEFT JOIN fences USING (column_name) GROUP BY column_name, low_fence, high_fence
