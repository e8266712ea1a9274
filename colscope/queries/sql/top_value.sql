-- The most frequent value of each text column of the purchases, with its count, share and ties.
WITH texts AS (
    SELECT purchase_id AS seen, unnest(['satisfaccion', 'categoria', 'canal', 'comentario']) AS column_name,
        unnest([satisfaccion, categoria, canal, comentario]) AS value
    FROM purchases
),
counted AS (
    SELECT column_name, value, count(*) AS cells, count(value) AS freq, min(seen) AS seen,
        max(count(value)) OVER (PARTITION BY column_name) AS top_count
    FROM texts GROUP BY column_name, value
)
SELECT column_name, first(value ORDER BY freq DESC, seen) AS top_value, top_count,
    coalesce(round_even(1e4 * top_count / nullif(sum(freq), 0), 0) / 100, 0) AS top_pct,
    count(value) FILTER (freq = top_count) AS mode_count
FROM counted GROUP BY column_name, top_count
