-- The leaves of the deliveries' structs and lists, profiled as if they were columns.
WITH slots AS (
    SELECT 'destination.town' AS field_path, destination.town AS text, NULL::DOUBLE AS x FROM deliveries
    UNION ALL SELECT 'destination.storey', NULL, destination.storey FROM deliveries
    UNION ALL SELECT 'destination.grid.east_km', NULL, destination.grid.east_km FROM deliveries
    UNION ALL SELECT 'destination.grid.north_km', NULL, destination.grid.north_km FROM deliveries
    UNION ALL SELECT 'parcel_kg[]', NULL, unnest(parcel_kg) FROM deliveries
    UNION ALL SELECT 'labels_on_box[]', unnest(labels_on_box), NULL FROM deliveries
),
cells AS (
    SELECT field_path, coalesce(text, (if(isnan(x), NULL, x) + 0.0)::VARCHAR) AS cell, CASE WHEN isfinite(x) THEN x END AS number
    FROM slots
)
SELECT field_path, count(*) AS slot_count, count(*) - count(cell) AS missing_count,
    count(DISTINCT cell) AS distinct_count, max(freq) AS top_count,
    min(number) AS min_value, median(number) AS median, max(number) AS max_value
FROM (SELECT *, count(cell) OVER (PARTITION BY field_path, cell) AS freq FROM cells) GROUP BY field_path
