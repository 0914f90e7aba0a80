-- uses: live_items
WITH files AS (
    SELECT file_path, replace(string_split(file_path, '/')[-1], '''', '') AS item_name,
           'video/' || regexp_extract(file_path, '[^/]\.([^./]*)$', 1) AS mime_type
    FROM local_files WHERE starts_with(file_path, '/media/')
), firsts AS (FROM live_items WHERE place = 1),
target AS (
    SELECT coalesce(min(item_id), '') FROM firsts
    WHERE item_name = 'media' AND mime_type = 'application/vnd.google-apps.folder'
)
SELECT file_path, item_name, mime_type, if(item_id IS NULL, 'create', 'exists') AS "action", item_id,
       if(item_id IS NULL, (FROM target), NULL) AS parent_id
FROM files LEFT JOIN firsts USING (item_name, mime_type)
