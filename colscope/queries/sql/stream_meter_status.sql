-- Each meter's last present reading, and how many readings it has missed since.
WITH present AS (
    SELECT meter_id, read_at AS last_present_time, reading AS last_reading FROM meter_readings WHERE NOT isnan(reading)
    QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY read_at DESC, received_at DESC, reading DESC) = 1
)
SELECT meter_id, max(read_at) AS last_time, last_present_time, last_reading,
    count(DISTINCT read_at) FILTER (last_present_time IS NULL OR read_at > last_present_time) AS missing_since
FROM meter_readings LEFT JOIN present USING (meter_id) GROUP BY ALL
