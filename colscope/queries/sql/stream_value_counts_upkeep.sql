-- The frequencies of quantity, rating and product group before and after the stream of corrections.
WITH original AS (SELECT DISTINCT purchase_id, cantidad, satisfaccion, categoria FROM purchases),
deciding AS (
    FROM purchase_changes WHERE op IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY changed_at DESC, change_id DESC) = 1
),
stages AS (
    SELECT 'before' AS stage, * FROM original
    UNION ALL SELECT 'after', * FROM original ANTI JOIN deciding USING (purchase_id)
    UNION ALL SELECT 'after', purchase_id, cantidad, satisfaccion, categoria FROM deciding WHERE op <> 'D'
),
texts AS (
    SELECT stage, unnest(['cantidad', 'satisfaccion', 'categoria']) AS column_name,
        unnest([cantidad::VARCHAR, satisfaccion, categoria]) AS value
    FROM stages
)
SELECT column_name, value, count(*) FILTER (stage = 'before') AS start_freq, count(*) FILTER (stage = 'after') AS end_freq
FROM texts WHERE value IS NOT NULL GROUP BY ALL
