-- The purchase amounts month by month, with the change since the month before.
WITH numbers AS (
    SELECT date_trunc('month', received_at)::DATE AS month, unnest(['precio', 'cantidad', 'descuento']) AS column_name,
        nullif(unnest([precio::DOUBLE, cantidad::DOUBLE, descuento::DOUBLE]), 'NaN') AS x
    FROM purchases
),
months AS (
    SELECT month, column_name, count(*) AS row_count, 100 * (count(*) - count(x)) / count(*) AS missing_pct,
        median(y) AS median, quantile_cont(y, 0.75) - quantile_cont(y, 0.25) AS iqr
    FROM (SELECT *, CASE WHEN isfinite(x) THEN x END AS y FROM numbers) GROUP BY ALL
)
SELECT later.*, later.missing_pct - earlier.missing_pct AS missing_pct_change,
    (later.median - earlier.median) / nullif(earlier.iqr, 0) AS median_shift
FROM months AS later
LEFT JOIN months AS earlier ON earlier.column_name = later.column_name AND earlier.month + INTERVAL 1 MONTH = later.month
