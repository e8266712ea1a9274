-- Split the readings into a clean table and a quarantine by each meter's fences, and count both.
WITH readings AS (
    SELECT meter_id, if(isnan(reading), NULL, reading) AS x,
        row_number() OVER (PARTITION BY meter_id, read_at ORDER BY received_at DESC, x DESC NULLS LAST) = 1 AS stays
    FROM meter_readings
),
fences AS (
    SELECT meter_id, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM (FROM readings WHERE stays) WHERE isfinite(x) GROUP BY ALL
),
judged AS (
    SELECT meter_id, x, CASE WHEN NOT stays THEN 'superseded' WHEN x IS NULL THEN 'missing'
        WHEN isinf(x) OR x NOT BETWEEN low_fence - 1e-6 AND high_fence + 1e-6 THEN 'outlier' ELSE 'clean' END AS fate
    FROM readings LEFT JOIN fences USING (meter_id)
)
SELECT meter_id, count(*) FILTER (fate = 'superseded') AS superseded_rows,
    count(*) FILTER (fate = 'missing') AS missing_rows, count(*) FILTER (fate = 'outlier') AS outlier_rows,
    count(*) FILTER (fate = 'clean') AS clean_rows,
    min(x) FILTER (fate = 'clean') AS clean_min, max(x) FILTER (fate = 'clean') AS clean_max
FROM judged GROUP BY meter_id
