-- The purchases with an amount outside its column's fences.
WITH numbers AS (
    SELECT purchase_id, unnest(['precio', 'cantidad', 'descuento']) AS column_name,
        nullif(unnest([precio::DOUBLE, cantidad::DOUBLE, descuento::DOUBLE]), 'NaN') AS x
    FROM purchases
),
fences AS (
    SELECT column_name, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM numbers WHERE isfinite(x) GROUP BY ALL
)
SELECT purchase_id, column_name, x AS value, if(x < low_fence, 'low', 'high') AS side,
    if(x < low_fence, low_fence, high_fence) AS fence
FROM numbers JOIN fences USING (column_name) WHERE x NOT BETWEEN low_fence - 1e-6 AND high_fence + 1e-6
