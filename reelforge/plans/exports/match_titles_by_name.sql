-- uses: load_latest_export, clean_titles
SELECT id, e.original_title, count(*) AS n_titles
FROM load_latest_export e JOIN clean_titles ON primary_title = e.original_title GROUP BY ALL
