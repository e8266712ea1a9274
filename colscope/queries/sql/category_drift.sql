-- Categories that appeared, vanished or changed their share since the baseline period.
WITH texts AS (
    SELECT received_at < '2024-07-01' AS in_baseline, unnest(['satisfaccion', 'categoria', 'canal']) AS column_name,
        unnest([satisfaccion, categoria, canal]) AS value
    FROM purchases
),
counted AS (
    SELECT column_name, value, count(*) FILTER (in_baseline) AS base_freq, count(*) FILTER (NOT in_baseline) AS current_freq
    FROM texts WHERE value IS NOT NULL GROUP BY ALL
),
shares AS (
    SELECT *, CASE WHEN base_freq = 0 THEN 'new' WHEN current_freq = 0 THEN 'gone' ELSE 'kept' END AS status,
        base_freq / greatest(sum(base_freq) OVER whole, 1) AS base_share,
        current_freq / greatest(sum(current_freq) OVER whole, 1) AS current_share
    FROM counted WINDOW whole AS (PARTITION BY column_name)
)
SELECT *, sum(abs(base_share - current_share)) OVER (PARTITION BY column_name) / 2 AS column_distance FROM shares
