-- uses: clean_titles, enrich_ratings, enrich_details, enrich_search, primary_releases
WITH details AS (FROM enrich_details QUALIFY id = min(id) OVER (PARTITION BY imdb_id)),
hits AS (
    SELECT tconst, count(*) FILTER (hit_no > 0) AS n_hits, min(track_price) FILTER (strong_match) AS lowest_price
    FROM enrich_search GROUP BY tconst
)
SELECT t.tconst, primary_title, rating_openreelindex AS mark, box_office, d.id AS details_id, d.budget, revenue,
       n_hits, lowest_price, all_worldwide, distributor,
       list_count([r.tconst, d.imdb_id, h.tconst, p.tconst])::INTEGER AS n_sources
FROM clean_titles t
LEFT JOIN enrich_ratings r ON r.tconst = t.tconst
LEFT JOIN details d ON d.imdb_id = t.tconst
LEFT JOIN hits h ON h.tconst = t.tconst
LEFT JOIN primary_releases p ON p.tconst = t.tconst
WHERE title_type = 'movie'
