-- uses: clean_titles, cohort_person_titles, match_media_to_titles, plan_media_sync, merge_search_store
WITH files AS (
    SELECT tconst AS film, "action" FROM match_media_to_titles JOIN plan_media_sync USING (file_path)
), counted AS (
    SELECT tconst, primary_title, (tconst IN (SELECT tconst FROM wanted)) IS TRUE AS is_wanted,
           (SELECT count(*) FROM files WHERE film = tconst) AS n_files,
           (SELECT count(*) FROM files WHERE film = tconst AND "action" = 'exists') AS n_uploaded,
           (SELECT min(track_price) FROM merge_search_store hit WHERE hit.tconst = title.tconst AND strong_match)
               AS lowest_price
    FROM clean_titles title WHERE title_type = 'movie'
)
SELECT *, CASE WHEN n_files > 0 THEN 'held'
               WHEN lowest_price IS NOT NULL THEN 'for_sale'
               WHEN tconst IN (SELECT tconst FROM merge_search_store) THEN 'no_offer'
               ELSE 'unanswered' END AS availability
FROM counted WHERE is_wanted OR tconst IN (SELECT tconst FROM cohort_person_titles)
