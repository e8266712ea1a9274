-- How each store's ratings are spread over the satisfaction scale.
WITH ratings AS (
    SELECT store_id, ['malo', 'regular', 'bueno', 'excelente'] AS scale,
        list_position(scale, lower(trim(satisfaccion, ' '))) AS rating, unnest([1, 2, 3, 4]) AS level_no
    FROM purchases
)
SELECT store_id, level_no, scale[level_no] AS level, count(*) FILTER (rating = level_no) AS freq,
    100 * count(*) FILTER (rating <= level_no) / count(*) AS cumulative_pct,
    level_no = list(rating ORDER BY rating)[(count(*) + 1) // 2] AS is_median
FROM ratings WHERE rating > 0 GROUP BY store_id, level_no, scale
