-- Each known buyer's favourite product group, and how varied their purchases are.
WITH texts AS (SELECT buyer_id, purchase_id AS seen, categoria AS value FROM purchases WHERE buyer_id IS NOT NULL),
counted AS (
    SELECT buyer_id, value, count(*) AS cells, count(value) AS freq, min(seen) AS seen,
        max(count(value)) OVER (PARTITION BY buyer_id) AS top_count
    FROM texts GROUP BY buyer_id, value
)
SELECT buyer_id, sum(freq)::BIGINT AS present_count, count(value) AS distinct_count,
    first(value ORDER BY freq DESC, seen) AS top_value, top_count,
    count(value) FILTER (freq = top_count) AS mode_count,
    coalesce(100 * top_count / nullif(present_count, 0), 0) AS top_pct
FROM counted GROUP BY buyer_id, top_count
