-- uses: plan_media_sync
SELECT 'existing' AS origin, item_id AS origin_key, item_name, mime_type, parent_id, trashed FROM remote_items
UNION ALL
SELECT 'created', min(file_path), item_name, mime_type, parent_id, false
FROM plan_media_sync WHERE "action" = 'create' GROUP BY item_name, mime_type, parent_id
