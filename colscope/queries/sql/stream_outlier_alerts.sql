-- One alert per purchase since the baseline period whose price is outside its store's fences then.
WITH once AS (
    SELECT DISTINCT purchase_id, store_id, if(isnan(precio), NULL, precio) AS x, received_at < '2024-07-01' AS in_baseline FROM purchases
),
history AS (
    SELECT store_id AS store, 'store' AS basis, x FROM once WHERE in_baseline AND store_id IS NOT NULL
    UNION ALL SELECT NULL, 'all', x FROM once WHERE in_baseline
),
fences AS (
    SELECT store, basis, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM history WHERE isfinite(x) GROUP BY ALL
),
judged AS (
    FROM once JOIN fences ON store_id = store OR basis = 'all' WHERE NOT in_baseline
    QUALIFY basis = max(basis) OVER (PARTITION BY purchase_id)
)
SELECT purchase_id, store_id, x AS precio, if(x < low_fence, 'low', 'high') AS side, basis
FROM judged WHERE x NOT BETWEEN low_fence - 1e-6 AND high_fence + 1e-6
