-- Fill missing prices with the store's median and missing product groups with its mode.
WITH once AS (SELECT DISTINCT purchase_id, store_id, if(isnan(precio), NULL, precio) AS price, categoria AS category FROM purchases),
medians AS (
    SELECT store_id, grouping(store_id) = 1 AS overall, median(price) AS middle
    FROM once WHERE isfinite(price) GROUP BY ROLLUP (store_id)
),
counted AS (
    SELECT store_id, grouping(store_id) = 1 AS overall, category, count(*) AS freq, min(purchase_id) AS seen
    FROM once WHERE category IS NOT NULL GROUP BY category, ROLLUP (store_id)
),
modes AS (SELECT store_id, overall, first(category ORDER BY freq DESC, seen) AS commonest FROM counted GROUP BY ALL)
SELECT purchase_id, precio, price IS NULL AND precio IS NOT NULL AS precio_filled,
    categoria, category IS NULL AND categoria IS NOT NULL AS categoria_filled
FROM (
    SELECT once.*, coalesce(price, middle, (SELECT middle FROM medians WHERE overall)) AS precio,
        coalesce(category, commonest, (SELECT commonest FROM modes WHERE overall)) AS categoria
    FROM once LEFT JOIN medians USING (store_id) LEFT JOIN modes USING (store_id)
)
