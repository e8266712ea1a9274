-- How well three links between tables would join.
WITH children AS (
    SELECT 'purchases' AS child_table, store_id AS child FROM purchases
    UNION ALL SELECT 'deliveries', purchase_id FROM deliveries
    UNION ALL SELECT 'purchase_changes', purchase_id FROM purchase_changes
),
parents AS (
    SELECT 'purchases' AS link, store_id AS parent FROM stores
    UNION SELECT unnest(['deliveries', 'purchase_changes']), purchase_id FROM purchases
)
SELECT coalesce(c.child_table, link) AS child_table, count(c.child_table) AS row_count,
    count(c.child_table) - count(child) AS null_rows, count(child) FILTER (parent IS NULL) AS orphan_rows,
    count(*) FILTER (child = parent) AS matched_rows, count(DISTINCT child) AS distinct_keys,
    count(DISTINCT child) FILTER (parent IS NULL) AS orphan_keys, coalesce(max(copies), 0) AS top_count,
    count(parent) FILTER (child IS NULL) AS unused_parent_keys
FROM (SELECT *, count(child) OVER (PARTITION BY child_table, child) AS copies FROM children) AS c
FULL JOIN parents ON c.child_table = link AND child = parent
GROUP BY 1
