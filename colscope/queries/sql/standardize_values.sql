-- Write the purchases without placeholders and variant spellings, and show how their counts moved.
WITH texts AS (
    SELECT unnest(['cantidad', 'satisfaccion', 'categoria', 'canal']) AS column_name,
        unnest([cantidad::VARCHAR, satisfaccion, categoria, canal]) AS value
    FROM purchases
),
stages AS (
    SELECT 'before' AS stage, column_name, value FROM texts
    UNION ALL
    SELECT 'after', column_name,
        CASE WHEN column_name = 'cantidad' THEN nullif(value, '-999')
            WHEN lower(trim(value, ' ')) NOT IN ('', 'n/a', 'na', 'null', '-', '?', 'sin dato')
            THEN nfc_normalize(lower(trim(value, ' '))) END
    FROM texts
),
counts AS (
    SELECT stage, column_name, sum(cells - freq)::BIGINT AS missing_count, count(value) AS distinct_count,
        max(freq) AS top_count, round_even(1e4 * missing_count / sum(cells), 0) / 100 AS pct
    FROM (SELECT stage, column_name, value, count(*) AS cells, count(value) AS freq FROM stages GROUP BY ALL)
    GROUP BY stage, column_name
)
SELECT stage, column_name, missing_count,
    CASE WHEN pct = 0 THEN 'OK' WHEN pct < 5 THEN 'BAJO' WHEN pct < 30 THEN 'MEDIO' ELSE 'ALTO' END AS severity,
    distinct_count, top_count
FROM counts
