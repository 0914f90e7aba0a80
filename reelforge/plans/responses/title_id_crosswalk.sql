-- uses: judged_responses, clean_titles
WITH claims AS (
    SELECT request_key AS details_key, nullif(doc ->> 'imdb_id', '') AS claimed_tconst,
           doc ->> 'original_title' AS claimed_name
    FROM judged_responses WHERE source_name = 'details' AND outcome = 'accepted'
)
SELECT details_key, claimed_tconst,
       CASE WHEN claimed_tconst IS NULL THEN 'unlinked' WHEN tconst IS NULL THEN 'unknown_title'
            WHEN primary_title = claimed_name THEN 'confirmed' ELSE 'other_name' END AS verdict,
       (SELECT count(*) FROM clean_titles t WHERE t.primary_title = claimed_name) AS n_namesakes,
       count(claimed_tconst) OVER (PARTITION BY claimed_tconst) AS n_claims
FROM claims LEFT JOIN clean_titles ON tconst = claimed_tconst
