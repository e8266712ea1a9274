-- Accept or hold back each of the tills' export files.
WITH lines AS (
    SELECT file_name, raw_line IN ('', 'precio;cantidad;satisfaccion;categoria;fecha') AS skipped,
        [if(trim(part, ' ') IN ('', 'NA', 'NaN'), NULL, trim(part, ' ')) FOR part IN string_split(raw_line, ';')] AS f
    FROM export_lines
),
judged AS (
    SELECT *, NOT skipped AND len(f) = 5
        AND (f[1] IS NULL OR regexp_full_match(f[1], '-?[0-9]+(\.[0-9]+)?'))
        AND (f[2] IS NULL OR regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL)
        AND f[5] IS NOT DISTINCT FROM strftime(try_strptime(f[5], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') AS good,
        NOT skipped AND NOT good AS bad
    FROM lines
)
SELECT file_name, count(*) FILTER (good) AS good_lines, count(*) FILTER (bad) AS bad_lines,
    sum(CASE WHEN good THEN 5 - list_count(f) WHEN bad THEN 5 ELSE 0 END)::BIGINT AS lost_cells,
    coalesce(round_even(1e4 * lost_cells / nullif(5 * (good_lines + bad_lines), 0), 0) / 100, 0) AS lost_pct,
    CASE WHEN lost_pct = 0 THEN 'OK' WHEN lost_pct < 5 THEN 'BAJO' WHEN lost_pct < 30 THEN 'MEDIO' ELSE 'ALTO' END AS severity,
    good_lines > 0 AND severity <> 'ALTO' AS accepted
FROM judged GROUP BY file_name
