-- Each purchase's place in the distribution of prices.
SELECT purchase_id, precio, count(*) OVER (ORDER BY precio) AS at_or_below,
    cume_dist() OVER (ORDER BY precio) AS cumulative_share,
    CASE WHEN precio <= quantile_cont(precio, 0.25) OVER () THEN 1 WHEN precio <= median(precio) OVER () THEN 2
        WHEN precio <= quantile_cont(precio, 0.75) OVER () THEN 3 ELSE 4 END AS band
FROM (SELECT DISTINCT purchase_id, precio FROM purchases WHERE isfinite(precio))
