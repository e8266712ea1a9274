-- Spread and worded shape of every meter's readings.
WITH readings AS (SELECT meter_id, CASE WHEN isfinite(reading) THEN reading END AS x FROM meter_readings),
placed AS (
    SELECT meter_id, x, quantile_cont(x, 0.25) OVER whole AS q1, nullif(median(x) OVER whole, 'NaN') AS median,
        quantile_cont(x, 0.75) OVER whole AS q3
    FROM readings WINDOW whole AS (PARTITION BY meter_id)
),
centred AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence,
        x - median - avg(x - median) OVER (PARTITION BY meter_id) AS d
    FROM placed
),
stats AS (
    SELECT meter_id, q1, median, q3, q3 - q1 AS iqr, low_fence, high_fence, count(x) AS n,
        min(x) AS min_value, max(x) AS max_value, max(x) - min(x) AS value_range, nullif(avg(x), 'NaN') AS mean,
        100 * count(*) FILTER (x NOT BETWEEN low_fence AND high_fence) / nullif(n, 0) AS outlier_pct,
        bool_and(x = floor(x) AND isfinite(x)) AS all_whole,
        nullif(sum(d ^ 2) / nullif(n - 1, 0), 'NaN') AS variance, sqrt(variance) AS stddev,
        CASE WHEN variance > 0 THEN avg(d ^ 3) / avg(d ^ 2) ^ 1.5 END AS g1,
        CASE WHEN variance > 0 THEN avg(d ^ 4) / avg(d ^ 2) ^ 2 - 3 END AS g2,
        round(if(n > 2, g1 * sqrt(n * (n - 1)) / (n - 2), g1), 11) AS skewness,
        round(if(n > 3, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)), g2), 11) AS kurtosis
    FROM centred GROUP BY meter_id, q1, median, q3, low_fence, high_fence
)
SELECT meter_id, n AS value_count, mean, value_range, variance, round(skewness, 4) AS skewness,
    CASE WHEN n = 0 THEN NULL WHEN stats.skewness > 0.5 THEN 'Positivo (cola derecha)'
        WHEN stats.skewness < -0.5 THEN 'Negativo (cola izquierda)' ELSE 'Aprox. simétrica' END AS skew_label,
    round(kurtosis, 4) AS kurtosis,
    CASE WHEN n = 0 THEN NULL WHEN stats.kurtosis > 0 THEN 'Leptocúrtica (colas pesadas)'
        WHEN stats.kurtosis < 0 THEN 'Platicúrtica (colas ligeras)' ELSE 'Mesocúrtica (≈ normal)' END AS kurtosis_label
FROM stats
