-- uses: live_items
SELECT folder_name, count(*) AS n_files, coalesce(n_same, 0) AS n_matches, coalesce(item_id, '') AS item_id
FROM (SELECT string_split(file_path, '/')[-2] AS folder_name FROM local_files WHERE starts_with(file_path, '/media/'))
LEFT JOIN live_items ON item_name = folder_name AND mime_type = 'application/vnd.google-apps.folder' AND place = 1
GROUP BY ALL
