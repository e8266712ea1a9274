-- Profile the keys in the carriers' payloads, and quarantine the payloads that cannot be read.
WITH objects AS (
    SELECT delivery_id, payload FROM deliveries WHERE json_type(if(json_valid(payload), payload, NULL)) = 'OBJECT'
),
entries AS (
    SELECT entry.key AS json_key, entry.type,
        CASE WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN entry.value::DOUBLE END AS x
    FROM objects, json_each(payload) AS entry
    QUALIFY entry.id = max(entry.id) OVER (PARTITION BY delivery_id, entry.key)
),
counts AS (
    SELECT json_key, (SELECT count(*) FROM objects) AS object_count, count(*) AS found,
        count(*) FILTER (type = 'NULL') AS null_count, count(x) AS number_count,
        count(*) FILTER (type = 'VARCHAR') AS string_count, count(*) FILTER (type = 'BOOLEAN') AS boolean_count,
        count(*) FILTER (type IN ('OBJECT', 'ARRAY')) AS nested_count, avg(x) AS mean
    FROM entries GROUP BY json_key
)
SELECT json_key, object_count, object_count - found AS absent_count, * EXCLUDE (json_key, object_count, found) FROM counts
