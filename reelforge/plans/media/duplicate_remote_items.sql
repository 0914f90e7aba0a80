-- uses: live_items
SELECT later.item_id, item_name, mime_type, kept.item_id AS kept_id,
       later.parent_id IS NOT DISTINCT FROM kept.parent_id AS same_folder
FROM live_items later JOIN live_items kept USING (item_name, mime_type)
WHERE kept.place = 1 AND later.place > 1 AND mime_type <> 'application/vnd.google-apps.folder'
