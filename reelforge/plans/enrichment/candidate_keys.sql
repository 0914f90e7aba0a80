-- Every key that a source should deliver, whether it is saved, and how to ask for it.
-- uses: catalogue_titles, load_latest_export, migrate_saved_stores
WITH asked AS (
    SELECT 'ratings' AS source_name, tconst AS request_key, primary_title, start_year FROM catalogue_titles
    UNION ALL
    SELECT unnest(['search', 'boxoffice']), tconst, primary_title, start_year FROM catalogue_titles
    WHERE title_type = 'movie'
    UNION ALL
    SELECT 'details', id::VARCHAR, NULL, NULL FROM load_latest_export
    WHERE original_title IN (SELECT primary_title FROM catalogue_titles)
)
SELECT *,
       EXISTS (FROM migrate_saved_stores s WHERE s.source_name = asked.source_name AND record_key = request_key)
           AS saved,
       CASE source_name
           WHEN 'ratings' THEN 'https://ratings.example/?i=' || request_key || '&plot=full'
           WHEN 'details' THEN 'https://details.example/3/movie/' || request_key
           WHEN 'boxoffice' THEN 'https://boxoffice.example/title/' || request_key || '?ref_=bo_se_r_1'
           ELSE concat('https://search.example/search?term=', replace(url_encode(primary_title), '%20', '+'),
                       '&explicit=Y&media=movie&country=us')
       END AS request_url
FROM asked
