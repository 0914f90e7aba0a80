-- uses: pending_keys, title_centrality
WITH weighted AS (
    SELECT source_name, request_key, n_attempts, request_url,
           round(coalesce(score / (SELECT avg(score) FROM title_centrality), 0) / (1 + n_attempts), 6) AS priority
    FROM pending_keys JOIN candidate_keys USING (source_name, request_key)
    LEFT JOIN title_centrality ON tconst = request_key
    WHERE source_name <> 'details'
)
SELECT source_name, request_key,
       row_number() OVER (PARTITION BY source_name ORDER BY priority DESC, request_key) AS "position",
       priority, request_url
FROM weighted QUALIFY "position" <= if(source_name = 'search', 1000, 2000)
