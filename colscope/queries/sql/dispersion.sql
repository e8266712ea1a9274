-- Extremes, range, variance and standard deviation of the order lines' numbers, in one pass.
WITH numbers AS (
    SELECT column_name, if(isnan(x), NULL, x) AS x
    FROM (SELECT COLUMNS(* EXCLUDE (l_returnflag, l_linestatus, l_shipdate))::DOUBLE FROM lineitem)
        UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
),
shifted AS (SELECT column_name, x, x - median(x) OVER (PARTITION BY column_name) AS shift FROM numbers),
centred AS (SELECT column_name, x, shift - avg(shift) OVER (PARTITION BY column_name) AS d FROM shifted),
stats AS (
    SELECT column_name, count(x) AS n,
        min(x) AS min_value, max(x) AS max_value, nullif(max(x) - min(x), 'NaN') AS value_range,
        nullif(sum(d ^ 2) / nullif(n - 1, 0), 'NaN') AS variance, sqrt(variance) AS stddev,
        CASE WHEN variance > 0 THEN avg(d ^ 3) / avg(d ^ 2) ^ 1.5 END AS g1,
        CASE WHEN variance > 0 THEN avg(d ^ 4) / avg(d ^ 2) ^ 2 - 3 END AS g2,
        round(if(n > 2, g1 * sqrt(n * (n - 1)) / (n - 2), g1), 11) AS skewness,
        round(if(n > 3, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)), g2), 11) AS kurtosis
    FROM centred GROUP BY column_name
)
SELECT column_name, n AS value_count,
    round(min_value, 4) AS min_value, round(max_value, 4) AS max_value, round(value_range, 4) AS value_range,
    round(variance, 4) AS variance, round(stddev, 4) AS stddev
FROM stats
