-- The full profile of a sale's five columns within each channel, to compare the channels.
WITH cells AS (
    SELECT seen, grp, column_name, (cid + 1)::INT AS position, type,
        CASE WHEN type = 'VARCHAR' THEN 'text' WHEN type IN ('DATE', 'TIMESTAMP') THEN 'time'
            WHEN type = 'BLOB' THEN 'bytes' WHEN type LIKE 'STRUCT%' OR type LIKE '%]' THEN 'nested'
            ELSE 'number' END AS kind,
        CASE WHEN type NOT IN ('FLOAT', 'DOUBLE') THEN written WHEN written = '-0.0' THEN '0.0'
            WHEN written NOT LIKE '%nan' THEN written END AS cell,
        CASE WHEN type = 'BOOLEAN' THEN (cell = 'true')::DOUBLE WHEN type = 'FLOAT' THEN cell::FLOAT::DOUBLE
            WHEN kind = 'number' THEN cell::DOUBLE END AS x
    FROM (SELECT purchase_id AS seen, [canal] AS grp, COLUMNS(['precio', 'cantidad', 'satisfaccion', 'categoria', 'fecha'])::VARCHAR FROM purchases)
        UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(* EXCLUDE (seen, grp))))
    JOIN pragma_table_info('purchases') ON name = column_name
),
placed AS (
    SELECT grp, column_name, x, quantile_cont(x, 0.25) OVER whole AS q1, nullif(median(x) OVER whole, 'NaN') AS median,
        quantile_cont(x, 0.75) OVER whole AS q3
    FROM cells WINDOW whole AS (PARTITION BY grp, column_name)
),
centred AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence,
        x - median - avg(x - median) OVER (PARTITION BY grp, column_name) AS d
    FROM placed
),
stats AS (
    SELECT grp, column_name, q1, median, q3, q3 - q1 AS iqr, low_fence, high_fence, count(x) AS n,
        min(x) AS min_value, max(x) AS max_value, max(x) - min(x) AS value_range, nullif(avg(x), 'NaN') AS mean,
        100 * count(*) FILTER (x NOT BETWEEN low_fence AND high_fence) / nullif(n, 0) AS outlier_pct,
        bool_and(x = floor(x) AND isfinite(x)) AS all_whole,
        nullif(sum(d ^ 2) / nullif(n - 1, 0), 'NaN') AS variance, sqrt(variance) AS stddev,
        CASE WHEN variance > 0 THEN avg(d ^ 3) / avg(d ^ 2) ^ 1.5 END AS g1,
        CASE WHEN variance > 0 THEN avg(d ^ 4) / avg(d ^ 2) ^ 2 - 3 END AS g2,
        round(if(n > 2, g1 * sqrt(n * (n - 1)) / (n - 2), g1), 11) AS skewness,
        round(if(n > 3, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)), g2), 11) AS kurtosis
    FROM centred GROUP BY grp, column_name, q1, median, q3, low_fence, high_fence
),
counted AS (
    SELECT grp, column_name, count(*) AS freq, min(seen) AS seen,
        CASE WHEN kind = 'time' THEN replace(strftime(cell::TIMESTAMP, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')
            WHEN type = 'BOOLEAN' THEN x::INT::VARCHAR WHEN kind = 'number' THEN replace(cell, 'inf', 'Infinity')
            ELSE cell END AS shown
    FROM cells WHERE cell IS NOT NULL GROUP BY ALL
),
modes AS (
    SELECT grp, column_name, max(freq) AS top_count, count(*) AS k, arg_min(shown, seen) AS top_value,
        CASE WHEN k = 1 THEN top_value WHEN k > 5 THEN 'Multimodal (' || k || ' modas)'
            ELSE if(k > 3, 'Trimodal: [', 'Bimodal: [') || string_agg(shown, ', ' ORDER BY seen) || ']' END AS worded
    FROM (FROM counted QUALIFY freq = max(freq) OVER (PARTITION BY grp, column_name)) GROUP BY grp, column_name
),
counts AS (
    SELECT grp, column_name, position, type, kind, count(*) AS row_count, count(cell) AS present_count,
        row_count - present_count AS missing_count, count(DISTINCT cell) AS distinct_count,
        min(if(kind = 'time', cell, NULL)::TIMESTAMP) AS earliest, max(if(kind = 'time', cell, NULL)::TIMESTAMP) AS latest,
        epoch_us(latest) - epoch_us(earliest) AS micros,
        CASE WHEN kind = 'time' THEN 'Temporal' WHEN kind = 'nested' THEN 'Compuesta'
            WHEN kind = 'number' AND count(x) = 0 THEN 'Numérica (vacía)'
            WHEN kind = 'number' THEN if(bool_and(x = floor(x) AND isfinite(x)), 'Numérica-Discreta', 'Numérica-Continua')
            WHEN kind = 'text' AND bool_or(regexp_matches(lower(cell),
                'malo|regular|bueno|excelente|bajo|medio|alto|primero|segundo|tercero|small|medium|large|low|high'))
            THEN 'Categórica-Ordinal' ELSE 'Categórica-Nominal' END AS variable_type
    FROM cells GROUP BY grp, column_name, position, type, kind
)
SELECT grp[1] AS canal, column_name, position,
    CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(type) END AS storage_type,
    row_count, present_count, missing_count,
    coalesce(round_even(1e4 * missing_count / nullif(row_count, 0), 0) / 100, 0) AS missing_pct,
    distinct_count, variable_type,
    round(min_value, 4) AS min_value, round(q1, 4) AS q1, round(median, 4) AS median,
    round(mean, 4) AS mean, round(q3, 4) AS q3, round(max_value, 4) AS max_value,
    if(kind = 'number', worded, modes.top_value) AS mode_label,
    round(value_range, 4) AS value_range, round(iqr, 4) AS iqr, round(variance, 4) AS variance,
    round(stddev, 4) AS stddev, round(low_fence, 4) AS low_fence, round(high_fence, 4) AS high_fence,
    round_even(round(100 * outlier_pct, 9), 0) / 100 AS outlier_pct, round(skewness, 4) AS skewness,
    CASE WHEN n = 0 THEN NULL WHEN stats.skewness > 0.5 THEN 'Positivo (cola derecha)'
        WHEN stats.skewness < -0.5 THEN 'Negativo (cola izquierda)' ELSE 'Aprox. simétrica' END AS skew_label,
    round(kurtosis, 4) AS kurtosis,
    CASE WHEN n = 0 THEN NULL WHEN stats.kurtosis > 0 THEN 'Leptocúrtica (colas pesadas)'
        WHEN stats.kurtosis < 0 THEN 'Platicúrtica (colas ligeras)' ELSE 'Mesocúrtica (≈ normal)' END AS kurtosis_label,
    if(kind = 'number', NULL, modes.top_value) AS top_value,
    if(kind = 'number', NULL, coalesce(modes.top_count, 0)) AS top_count,
    if(kind = 'number', NULL, coalesce(round_even(1e4 * modes.top_count / nullif(present_count, 0), 0) / 100, 0)) AS top_pct,
    replace(strftime(earliest, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS min_time,
    replace(strftime(latest, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS max_time,
    (micros // 86400000000) || ' days ' || replace(strftime(make_timestamp(micros), '%H:%M:%S.%f'), '.000000', '') AS time_span
FROM counts JOIN stats USING (grp, column_name) LEFT JOIN modes USING (grp, column_name)
