-- The drive items outside the trash, each with its place among those of the same name and type.
SELECT *, row_number() OVER (same ORDER BY seq, item_id) AS place, count(*) OVER same AS n_same
FROM remote_items WHERE NOT trashed WINDOW same AS (PARTITION BY item_name, mime_type)
