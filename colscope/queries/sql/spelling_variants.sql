-- Map the variant spellings in the purchases' categories to the commonest one.
WITH texts AS (
    SELECT unnest(['satisfaccion', 'categoria', 'canal']) AS column_name,
        unnest([satisfaccion, categoria, canal]) AS value
    FROM purchases
),
counted AS (
    SELECT column_name, value, nfc_normalize(lower(trim(value, ' '))) AS folded, count(*) AS freq
    FROM texts WHERE value IS NOT NULL GROUP BY ALL
)
SELECT column_name, value, folded,
    first(value) OVER (PARTITION BY column_name, folded ORDER BY freq DESC, value) AS canonical,
    freq, (sum(freq) OVER spellings)::BIGINT AS folded_freq
FROM counted WINDOW spellings AS (PARTITION BY column_name, folded) QUALIFY count(*) OVER spellings > 1
