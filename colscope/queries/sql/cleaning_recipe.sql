-- The later purchases, cleaned by the fills and fences of the baseline period.
WITH once AS (
    SELECT DISTINCT purchase_id, received_at < '2024-07-01' AS early, precio, cantidad, satisfaccion, categoria
    FROM purchases
),
raw AS (
    SELECT purchase_id, early, unnest([1, 2, 3, 4]) AS place,
        unnest(['precio', 'cantidad', 'satisfaccion', 'categoria']) AS name,
        unnest([precio, cantidad::DOUBLE, NULL, NULL]) AS x,
        nfc_normalize(lower(trim(unnest([NULL, NULL, satisfaccion, categoria]), ' '))) AS text
    FROM once
),
cells AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(x) AND x <> -999 THEN x END AS x,
        CASE WHEN text NOT IN ('', 'n/a', 'na', 'null', '-', '?', 'sin dato') THEN text END AS text)
    FROM raw
),
fences AS (
    SELECT name, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM cells WHERE early GROUP BY name
),
modes AS (
    SELECT name, text AS mode FROM cells WHERE early AND text IS NOT NULL GROUP BY name, text
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, min(purchase_id)) = 1
),
cleaned AS (
    SELECT purchase_id, place, name, CASE WHEN x < low - 1e-6 THEN low WHEN x > high + 1e-6 THEN high END AS fence,
        coalesce(fence, x, median) AS number, coalesce(text, mode) AS word,
        x IS NULL AND median IS NOT NULL OR text IS NULL AND mode IS NOT NULL AS filled
    FROM cells LEFT JOIN fences USING (name) LEFT JOIN modes USING (name) WHERE NOT early
)
SELECT purchase_id, max(number) FILTER (place = 1) AS precio, max(number) FILTER (place = 2) AS cantidad,
    max(word) FILTER (place = 3) AS satisfaccion, max(word) FILTER (place = 4) AS categoria,
    coalesce(list(name ORDER BY place) FILTER (filled), []) AS filled_columns,
    coalesce(list(name ORDER BY place) FILTER (fence IS NOT NULL), []) AS capped_columns
FROM cleaned GROUP BY purchase_id
