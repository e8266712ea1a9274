-- The readings' profile per metric and day, revised when late rows come.
WITH days AS (
    SELECT metric, read_at::DATE AS day, count(*) AS row_count, count(*) - count(if(isnan(reading), NULL, reading)) AS missing_count,
        count(*) FILTER (isinf(reading)) AS infinite_count,
        coalesce(round_even(1e4 * missing_count / nullif(row_count, 0), 0) / 100, 0) AS pct,
        min(x) AS min_value, avg(x) AS mean, max(x) AS max_value
    FROM (SELECT *, CASE WHEN isfinite(reading) THEN reading END AS x FROM meter_readings) GROUP BY metric, day
)
SELECT metric, day, row_count, missing_count, infinite_count,
    CASE WHEN pct = 0 THEN 'OK' WHEN pct < 5 THEN 'BAJO' WHEN pct < 30 THEN 'MEDIO' ELSE 'ALTO' END AS severity,
    min_value, mean, max_value
FROM days
