-- Every meter's period of service, its usual interval and its gaps.
WITH steps AS (
    SELECT *, (epoch_us(read_at) - epoch_us(lag(read_at) OVER (PARTITION BY meter_id ORDER BY read_at))) / 1e6 AS step
    FROM (SELECT DISTINCT meter_id, read_at FROM meter_readings)
),
usual AS (
    SELECT meter_id, first(step ORDER BY freq DESC, step) AS usual_step_s
    FROM (SELECT meter_id, step, count(step) AS freq FROM steps GROUP BY ALL) GROUP BY meter_id
)
SELECT meter_id, count(*) AS time_count, min(read_at) AS min_time, max(read_at) AS max_time,
    usual_step_s, max(step) AS longest_step_s, count(*) FILTER (step > usual_step_s) AS gap_count
FROM steps JOIN usual USING (meter_id) GROUP BY ALL
