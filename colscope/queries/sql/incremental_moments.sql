-- The moments of the purchase amounts after each quarter's load, from stored summaries.
WITH numbers AS (
    SELECT date_trunc('quarter', received_at)::DATE AS arrived, unnest(['precio', 'cantidad', 'descuento']) AS column_name,
        nullif(unnest([precio::DOUBLE, cantidad::DOUBLE, descuento::DOUBLE]), 'NaN') AS x
    FROM purchases
),
so_far AS (
    SELECT load_start, column_name, CASE WHEN isfinite(x) THEN x END AS x
    FROM numbers JOIN (SELECT DISTINCT arrived AS load_start FROM numbers) ON arrived <= load_start
),
placed AS (
    SELECT load_start, column_name, x, quantile_cont(x, 0.25) OVER whole AS q1, nullif(median(x) OVER whole, 'NaN') AS median,
        quantile_cont(x, 0.75) OVER whole AS q3
    FROM so_far WINDOW whole AS (PARTITION BY load_start, column_name)
),
centred AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence,
        x - median - avg(x - median) OVER (PARTITION BY load_start, column_name) AS d
    FROM placed
),
stats AS (
    SELECT load_start, column_name, q1, median, q3, q3 - q1 AS iqr, low_fence, high_fence, count(x) AS n,
        min(x) AS min_value, max(x) AS max_value, max(x) - min(x) AS value_range, nullif(avg(x), 'NaN') AS mean,
        100 * count(*) FILTER (x NOT BETWEEN low_fence AND high_fence) / nullif(n, 0) AS outlier_pct,
        bool_and(x = floor(x) AND isfinite(x)) AS all_whole,
        nullif(sum(d ^ 2) / nullif(n - 1, 0), 'NaN') AS variance, sqrt(variance) AS stddev,
        CASE WHEN variance > 0 THEN avg(d ^ 3) / avg(d ^ 2) ^ 1.5 END AS g1,
        CASE WHEN variance > 0 THEN avg(d ^ 4) / avg(d ^ 2) ^ 2 - 3 END AS g2,
        round(if(n > 2, g1 * sqrt(n * (n - 1)) / (n - 2), g1), 11) AS skewness,
        round(if(n > 3, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)), g2), 11) AS kurtosis
    FROM centred GROUP BY load_start, column_name, q1, median, q3, low_fence, high_fence
)
SELECT load_start, column_name, n AS value_count, min_value, max_value, mean, variance,
    round(skewness, 4) AS skewness, round(kurtosis, 4) AS kurtosis
FROM stats
