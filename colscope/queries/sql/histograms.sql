-- Twenty equal bins for each purchase amount, with the outliers in bins of their own.
WITH numbers AS (
    SELECT unnest(['precio', 'cantidad', 'descuento']) AS column_name,
        nullif(unnest([precio::DOUBLE, cantidad::DOUBLE, descuento::DOUBLE]), 'NaN') AS x
    FROM purchases
),
fences AS (
    SELECT column_name, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM numbers WHERE isfinite(x) GROUP BY ALL
),
sided AS (
    SELECT column_name, x, CASE WHEN x < low_fence - 1e-6 THEN -1 WHEN x > high_fence + 1e-6 THEN 20 END AS outer_bin
    FROM numbers JOIN fences USING (column_name) WHERE isfinite(x)
),
scales AS (SELECT column_name, min(x) AS lo, max(x) AS hi FROM sided WHERE outer_bin IS NULL GROUP BY ALL)
SELECT column_name, coalesce(outer_bin, if(hi = lo, 0, least(floor(20 * (x - lo) / (hi - lo)), 19)))::INT AS bin,
    count(*) AS freq, min(x) AS min_value, max(x) AS max_value
FROM sided JOIN scales USING (column_name) GROUP BY ALL
