-- The exact five-number summary, interquartile range and fences of the purchase amounts.
WITH numbers AS (
    SELECT unnest(['precio', 'cantidad', 'descuento']) AS column_name,
        nullif(unnest([precio::DOUBLE, cantidad::DOUBLE, descuento::DOUBLE]), 'NaN') AS x
    FROM purchases
)
SELECT column_name, count(x) AS value_count, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value,
    q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
FROM numbers WHERE isfinite(x) GROUP BY column_name
