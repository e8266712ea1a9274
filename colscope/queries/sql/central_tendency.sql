-- Mean beside median for the purchase amounts; a wide gap between them points to a long tail.
WITH numbers AS (
    SELECT unnest(['precio', 'cantidad', 'descuento']) AS column_name,
        nullif(unnest([precio::DOUBLE, cantidad::DOUBLE, descuento::DOUBLE]), 'NaN') AS x
    FROM purchases
),
finite AS (SELECT column_name, CASE WHEN isfinite(x) THEN x END AS x FROM numbers)
SELECT column_name, count(x) AS value_count, avg(x) AS mean, median(x) AS median FROM finite GROUP BY ALL
