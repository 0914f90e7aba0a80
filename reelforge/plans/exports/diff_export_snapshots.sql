-- uses: load_latest_export
SELECT coalesce(a.id, b.id) AS id,
       CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed' ELSE 'renamed' END AS change_type,
       a.original_title AS old_title, b.original_title AS new_title
FROM (FROM export_entries WHERE export_no = (SELECT max(export_no) - 1 FROM export_days)) a
FULL JOIN load_latest_export b ON a.id = b.id
WHERE a.id IS NULL OR b.id IS NULL OR a.original_title IS DISTINCT FROM b.original_title
