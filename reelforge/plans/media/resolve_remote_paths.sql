WITH RECURSIVE placed AS (
    SELECT item_id, if(parent_id IS NULL, 'rooted', 'orphaned') AS chain_state, item_id AS top_id, 0 AS "depth",
           item_name AS full_path, trashed IS TRUE AS in_trash
    FROM remote_items WHERE parent_id IS NULL OR parent_id NOT IN (SELECT item_id FROM remote_items)
    UNION ALL
    SELECT i.item_id, chain_state, top_id, "depth" + 1, full_path || '/' || item_name, in_trash OR trashed IS TRUE
    FROM remote_items i JOIN placed ON i.parent_id = placed.item_id
)
SELECT item_id, coalesce(chain_state, 'cycle') AS chain_state, top_id, "depth", full_path, in_trash
FROM remote_items LEFT JOIN placed USING (item_id)
