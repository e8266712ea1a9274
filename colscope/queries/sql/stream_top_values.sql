-- Each store's current most frequent rating, product group and channel.
WITH texts AS (
    SELECT store_id, purchase_id AS seen, unnest(['satisfaccion', 'categoria', 'canal']) AS column_name,
        unnest([satisfaccion, categoria, canal]) AS value
    FROM purchases
),
counted AS (
    SELECT store_id, column_name, value, count(*) AS cells, count(value) AS freq, min(seen) AS seen,
        max(count(value)) OVER (PARTITION BY store_id, column_name) AS top_count
    FROM texts GROUP BY store_id, column_name, value
)
SELECT store_id, column_name, sum(freq)::BIGINT AS present_count, count(value) AS distinct_count,
    first(value ORDER BY freq DESC, seen) AS top_value, top_count
FROM counted WHERE value IS NOT NULL GROUP BY store_id, column_name, top_count
