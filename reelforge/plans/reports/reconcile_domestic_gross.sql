-- uses: enrich_ratings, primary_releases
SELECT tconst, box_office AS ratings_gross, all_domestic AS page_gross, box_office - all_domestic AS difference,
       CASE WHEN page_gross IS NULL THEN 'ratings_only' WHEN ratings_gross IS NULL THEN 'page_only'
            WHEN difference = 0 THEN 'equal'
            WHEN 100 * abs(difference)::HUGEINT <= greatest(ratings_gross, page_gross) THEN 'close'
            ELSE 'conflict' END AS verdict
FROM enrich_ratings FULL JOIN primary_releases USING (tconst)
WHERE coalesce(box_office, all_domestic) IS NOT NULL
