-- uses: merge_box_office_store
SELECT nconst, count(*) AS n_films, sum(gross)::BIGINT AS total_gross,
       first(tconst ORDER BY gross DESC, tconst) AS top_tconst, max(gross) AS top_gross
FROM (SELECT DISTINCT nconst, tconst FROM title_principals)
JOIN (SELECT tconst, max(all_worldwide) AS gross FROM merge_box_office_store GROUP BY tconst) USING (tconst)
WHERE gross IS NOT NULL GROUP BY nconst
