-- Load the tills' exports, quarantine their bad lines, and profile the good ones.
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
),
cells AS (
    SELECT unnest(['precio', 'cantidad', 'satisfaccion', 'categoria', 'fecha']) AS column_name,
        unnest([(f[1]::DOUBLE + 0.0)::VARCHAR, f[2]::BIGINT::VARCHAR, f[3], f[4], f[5]]) AS cell,
        unnest([f[1]::DOUBLE, f[2]::DOUBLE]) AS x
    FROM judged WHERE good
)
SELECT column_name, (SELECT count(*) FROM judged WHERE good) AS good_lines,
    (SELECT count(*) FROM judged WHERE bad) AS bad_lines, count(*) - count(cell) AS missing_count,
    count(DISTINCT cell) AS distinct_count, avg(x) AS mean, median(x) AS median
FROM cells GROUP BY column_name
