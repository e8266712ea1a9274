-- Every meter's outages.
WITH times AS (
    SELECT meter_id, read_at, count(if(isnan(reading), NULL, reading)) = 0 AS lost FROM meter_readings GROUP BY ALL
),
islands AS (
    SELECT *, max(read_at) OVER (PARTITION BY meter_id) AS last_time,
        row_number() OVER (PARTITION BY meter_id ORDER BY read_at)
            - row_number() OVER (PARTITION BY meter_id, lost ORDER BY read_at) AS island
    FROM times
)
SELECT meter_id, min(read_at) AS run_start, max(read_at) AS run_end, count(*) AS run_length,
    run_end = last_time AS ongoing
FROM islands WHERE lost GROUP BY meter_id, island, last_time
