-- The complete, ranked frequency tables of seven columns of the purchases.
WITH texts AS (
    SELECT unnest(['store_id', 'buyer_id', 'cantidad', 'satisfaccion', 'categoria', 'devuelto', 'canal']) AS column_name,
        unnest([store_id::VARCHAR, buyer_id::VARCHAR, cantidad::VARCHAR, satisfaccion, categoria, devuelto::VARCHAR, canal]) AS value
    FROM purchases
)
SELECT column_name, value, count(*) AS freq, rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC) AS freq_rank
FROM texts WHERE value IS NOT NULL GROUP BY column_name, value
