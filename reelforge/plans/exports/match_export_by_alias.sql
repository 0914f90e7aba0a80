-- uses: match_titles_by_name
WITH other_names AS (
    SELECT tconst, original_title, 'original_title' AS matched_on FROM clean_titles
    UNION ALL
    SELECT tconst, title, 'alias' FROM title_akas JOIN clean_titles ON tconst = title_id WHERE title NOT IN ('\N', '')
)
SELECT id, original_title, matched_on, count(DISTINCT tconst) AS n_titles, min(tconst) AS first_tconst
FROM load_latest_export ANTI JOIN match_titles_by_name USING (id) JOIN other_names USING (original_title)
GROUP BY id, original_title, matched_on
QUALIFY row_number() OVER (PARTITION BY id ORDER BY matched_on = 'alias') = 1
