-- uses: export_entries
WITH stretches AS (
    SELECT id, min(export_date) AS valid_from, max(export_no) AS last_no, original_title, count(*)::INTEGER AS n_exports
    FROM (
        SELECT *, export_no - row_number() OVER (PARTITION BY id, original_title ORDER BY export_no) AS stretch
        FROM export_entries
    )
    GROUP BY id, original_title, stretch
)
SELECT id, valid_from, export_date AS valid_to, original_title, n_exports
FROM stretches LEFT JOIN export_days ON export_no = last_no + 1
