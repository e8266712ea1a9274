-- Exact price quartiles and distinct buyers per town, per area and overall.
SELECT ['town', 'area', '', 'all'][grouping(area, town) + 1] AS level, area, town, count(*) AS row_count,
    count(DISTINCT buyer_id) AS distinct_buyers, count(x) AS value_count,
    quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3, avg(x) AS mean
FROM (SELECT *, CASE WHEN isfinite(precio) THEN precio END AS x FROM purchases) LEFT JOIN stores USING (store_id)
GROUP BY ROLLUP (area, town)
