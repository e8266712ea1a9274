-- Fourteen exact statistics of the price.
WITH numbers AS (SELECT 'precio' AS column_name, if(isnan(precio), NULL, precio) AS x FROM purchases),
placed AS (
    SELECT column_name, x, quantile_cont(x, 0.25) OVER whole AS q1, nullif(median(x) OVER whole, 'NaN') AS median,
        quantile_cont(x, 0.75) OVER whole AS q3
    FROM numbers WINDOW whole AS (PARTITION BY column_name)
),
centred AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence,
        x - median - avg(x - median) OVER (PARTITION BY column_name) AS d
    FROM placed
),
stats AS (
    SELECT column_name, q1, median, q3, q3 - q1 AS iqr, low_fence, high_fence, count(x) AS n,
        min(x) AS min_value, max(x) AS max_value, max(x) - min(x) AS value_range, nullif(avg(x), 'NaN') AS mean,
        100 * count(*) FILTER (x NOT BETWEEN low_fence AND high_fence) / nullif(n, 0) AS outlier_pct,
        bool_and(x = floor(x) AND isfinite(x)) AS all_whole,
        nullif(sum(d ^ 2) / nullif(n - 1, 0), 'NaN') AS variance, sqrt(variance) AS stddev,
        CASE WHEN variance > 0 THEN avg(d ^ 3) / avg(d ^ 2) ^ 1.5 END AS g1,
        CASE WHEN variance > 0 THEN avg(d ^ 4) / avg(d ^ 2) ^ 2 - 3 END AS g2,
        round(if(n > 2, g1 * sqrt(n * (n - 1)) / (n - 2), g1), 11) AS skewness,
        round(if(n > 3, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)), g2), 11) AS kurtosis
    FROM centred GROUP BY column_name, q1, median, q3, low_fence, high_fence
)
SELECT n AS present_count,
    round(mean, 4) AS mean, round(median, 4) AS median, round(stddev, 4) AS stddev,
    round(min_value, 4) AS min_value, round(q1, 4) AS q1, round(q3, 4) AS q3,
    round(max_value, 4) AS max_value, round(iqr, 4) AS iqr, round(low_fence, 4) AS low_fence,
    round(high_fence, 4) AS high_fence, round_even(round(100 * outlier_pct, 9), 0) / 100 AS outlier_pct, round(skewness, 4) AS skewness,
    round(kurtosis, 4) AS kurtosis
FROM stats
