-- uses: export_entries
SELECT id, last(original_title ORDER BY export_date) AS original_title,
       last(popularity ORDER BY export_date) AS popularity,
       min(export_date) AS first_seen, max(export_date) AS last_seen
FROM export_entries GROUP BY id
