-- Each channel's outlying prices per day, by the fences of the four weeks before.
WITH prices AS (
    SELECT [canal] AS grp, fecha::DATE AS day, precio AS x FROM purchases WHERE fecha IS NOT NULL AND isfinite(precio)
),
windows AS (
    SELECT grp, day, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM (SELECT grp, day + unnest(range(1, 29))::INT AS day, x FROM prices) GROUP BY grp, day
)
SELECT grp[1] AS canal, day, count(*) AS value_count, coalesce(n, 0) AS window_count, low_fence, high_fence,
    sum((x NOT BETWEEN low_fence - 1e-6 AND high_fence + 1e-6)::INT)::BIGINT AS outlier_count
FROM prices LEFT JOIN windows USING (grp, day) GROUP BY ALL
