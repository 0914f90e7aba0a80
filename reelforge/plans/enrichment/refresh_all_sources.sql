-- Holds when catalogue_titles is given as the cohort's titles.
-- uses: plan_refresh, enrich_ratings, enrich_details, enrich_search, enrich_box_office
WITH added (source_name, n_rows_added) AS (
    SELECT 'ratings', count(*) FROM enrich_ratings UNION ALL SELECT 'details', count(*) FROM enrich_details
    UNION ALL SELECT 'search', count(*) FROM enrich_search UNION ALL SELECT 'boxoffice', count(*) FROM enrich_box_office
)
SELECT source_name,
       (SELECT count(*) FROM candidate_keys WHERE source_name = added.source_name) AS n_candidates,
       (SELECT count(*) FROM candidate_keys WHERE source_name = added.source_name AND saved) AS n_saved,
       (SELECT count(*) FROM new_answers WHERE source_name = added.source_name) AS n_enriched,
       n_rows_added,
       (SELECT count(*) FROM pending_keys WHERE source_name = added.source_name) AS n_pending,
       (SELECT count(*) FROM plan_refresh WHERE source_name = added.source_name) AS n_planned
FROM added
