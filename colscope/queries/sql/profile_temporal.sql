-- Extent, span and most frequent moment of every date and time column of three tables.
WITH written AS (
    SELECT 'purchases' AS table_name, column_name, written
    FROM (SELECT COLUMNS(*)::VARCHAR FROM purchases) UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'meter_readings' AS table_name, column_name, written
    FROM (SELECT COLUMNS(*)::VARCHAR FROM meter_readings) UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'survey_responses' AS table_name, column_name, written
    FROM (SELECT COLUMNS(*)::VARCHAR FROM survey_responses) UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
),
cells AS (
    SELECT table_name, column_name, ordinal_position::INT AS position, data_type AS type,
        CASE WHEN type NOT IN ('FLOAT', 'DOUBLE') THEN written WHEN written = '-0.0' THEN '0.0'
            WHEN written NOT LIKE '%nan' THEN written END AS cell
    FROM written JOIN information_schema.columns USING (table_name, column_name)
),
counted AS (
    SELECT table_name, column_name, cell::TIMESTAMP AS moment, count(cell) AS freq
    FROM cells WHERE type IN ('DATE', 'TIMESTAMP') GROUP BY ALL
),
figures AS (
    SELECT table_name, column_name, sum(freq)::BIGINT AS present_count, count(moment) AS distinct_count,
        min(moment) AS min_time, max(moment) AS max_time, epoch_us(max_time) - epoch_us(min_time) AS micros,
        first(moment ORDER BY freq DESC, moment) AS top_time, max(freq) AS top_count
    FROM counted GROUP BY table_name, column_name
)
SELECT table_name, column_name, present_count, distinct_count, min_time, max_time,
    (micros // 86400000000) || ' days ' || replace(strftime(make_timestamp(micros), '%H:%M:%S.%f'), '.000000', '') AS time_span,
    top_time, top_count, coalesce(round_even(1e4 * top_count / nullif(present_count, 0), 0) / 100, 0) AS top_pct
FROM figures
