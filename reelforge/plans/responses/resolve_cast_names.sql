-- uses: judged_responses, clean_names
WITH actors AS (
    SELECT DISTINCT request_key AS tconst, trim(unnest(string_split(doc ->> 'Actors', ',')), ' ') AS actor_name
    FROM judged_responses WHERE source_name = 'ratings' AND outcome = 'accepted'
)
SELECT a.tconst, actor_name,
       CASE WHEN count(DISTINCT p.nconst) = 1 THEN min(p.nconst)
            WHEN count(DISTINCT n.nconst) = 1 THEN min(n.nconst) END AS nconst,
       count(DISTINCT n.nconst) AS n_namesakes, count(DISTINCT p.nconst) AS n_credited
FROM actors a
LEFT JOIN clean_names n ON primary_name = actor_name
LEFT JOIN title_principals p ON p.tconst = a.tconst AND p.nconst = n.nconst
WHERE actor_name NOT IN ('', 'N/A') GROUP BY a.tconst, actor_name
