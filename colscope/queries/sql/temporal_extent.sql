-- The period that each time column of the meter readings covers, from their extremes alone.
WITH extents AS (
    SELECT column_name, min(moment) AS earliest, max(moment) AS latest, epoch_us(latest) - epoch_us(earliest) AS micros
    FROM meter_readings UNPIVOT INCLUDE NULLS (moment FOR column_name IN (read_at, received_at))
    GROUP BY column_name
)
SELECT column_name,
    replace(strftime(earliest, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS min_time,
    replace(strftime(latest, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS max_time,
    (micros // 86400000000) || ' days ' || replace(strftime(make_timestamp(micros), '%H:%M:%S.%f'), '.000000', '') AS time_span
FROM extents
