-- uses: load_latest_export, clean_titles
SELECT primary_title AS title_name, count(DISTINCT tconst) AS n_titles,
       count(DISTINCT tconst) FILTER (title_type = 'movie') AS n_films, count(DISTINCT id) AS n_ids,
       count(*) AS n_pairs, count(*) / sum(count(*)) OVER () AS pair_share
FROM load_latest_export e JOIN clean_titles ON primary_title = e.original_title
GROUP BY primary_title QUALIFY n_pairs >= 2
