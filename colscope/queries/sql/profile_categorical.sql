-- Type, distinct values and most frequent value of the documents' text columns.
WITH texts AS (
    SELECT doc_id AS seen, unnest(['text', 'lang', 'source']) AS column_name,
        unnest([text, lang, source]) AS value
    FROM documents
),
counted AS (
    SELECT column_name, value, count(*) AS cells, count(value) AS freq, min(seen) AS seen,
        max(count(value)) OVER (PARTITION BY column_name) AS top_count
    FROM texts GROUP BY column_name, value
)
SELECT column_name, sum(freq)::BIGINT AS present_count, sum(cells - freq)::BIGINT AS missing_count,
    count(value) AS distinct_count,
    CASE WHEN bool_or(regexp_matches(lower(value),
            'malo|regular|bueno|excelente|bajo|medio|alto|primero|segundo|tercero|small|medium|large|low|high'))
        THEN 'Categórica-Ordinal' ELSE 'Categórica-Nominal' END AS variable_type,
    first(value ORDER BY freq DESC, seen) AS top_value, top_count,
    coalesce(round_even(1e4 * top_count / nullif(present_count, 0), 0) / 100, 0) AS top_pct
FROM counted GROUP BY column_name, top_count
