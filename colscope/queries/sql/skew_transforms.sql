-- Whether a root or a logarithm makes five questionnaire measures more symmetric.
WITH numbers AS (
    SELECT unnest(['income', 'spend', 'visits', 'duration_s', 'score']) AS column_name,
        nullif(unnest([income::DOUBLE, spend::DOUBLE, visits::DOUBLE, duration_s::DOUBLE, score::DOUBLE]), 'NaN') AS x
    FROM survey_responses
),
scaled AS (
    SELECT column_name, unnest([1, 2, 3]) AS scale, unnest([x, sqrt(x), ln(1 + x)]) AS x
    FROM (SELECT column_name, CASE WHEN isfinite(x) AND x >= 0 THEN x END AS x FROM numbers)
),
placed AS (
    SELECT column_name, scale, x, quantile_cont(x, 0.25) OVER whole AS q1, nullif(median(x) OVER whole, 'NaN') AS median,
        quantile_cont(x, 0.75) OVER whole AS q3
    FROM scaled WINDOW whole AS (PARTITION BY column_name, scale)
),
centred AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence,
        x - median - avg(x - median) OVER (PARTITION BY column_name, scale) AS d
    FROM placed
),
stats AS (
    SELECT column_name, scale, q1, median, q3, q3 - q1 AS iqr, low_fence, high_fence, count(x) AS n,
        min(x) AS min_value, max(x) AS max_value, max(x) - min(x) AS value_range, nullif(avg(x), 'NaN') AS mean,
        100 * count(*) FILTER (x NOT BETWEEN low_fence AND high_fence) / nullif(n, 0) AS outlier_pct,
        bool_and(x = floor(x) AND isfinite(x)) AS all_whole,
        nullif(sum(d ^ 2) / nullif(n - 1, 0), 'NaN') AS variance, sqrt(variance) AS stddev,
        CASE WHEN variance > 0 THEN avg(d ^ 3) / avg(d ^ 2) ^ 1.5 END AS g1,
        CASE WHEN variance > 0 THEN avg(d ^ 4) / avg(d ^ 2) ^ 2 - 3 END AS g2,
        round(if(n > 2, g1 * sqrt(n * (n - 1)) / (n - 2), g1), 11) AS skewness,
        round(if(n > 3, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)), g2), 11) AS kurtosis
    FROM centred GROUP BY column_name, scale, q1, median, q3, low_fence, high_fence
)
SELECT column_name, ['none', 'sqrt', 'log1p'][scale] AS transform, n AS value_count,
    round(skewness, 4) AS skewness, round(kurtosis, 4) AS kurtosis,
    CASE WHEN stats.skewness > 0.5 THEN 'Positivo (cola derecha)'
        WHEN stats.skewness < -0.5 THEN 'Negativo (cola izquierda)' ELSE 'Aprox. simétrica' END AS skew_label,
    row_number() OVER (PARTITION BY column_name ORDER BY abs(stats.skewness) NULLS LAST, scale) = 1 AS best
FROM stats
