-- uses: saved_rows, enrich_search, merge_box_office_store, usable_answers, candidate_keys
WITH starting AS (
    SELECT 'search' AS source_name, texts['tconst'] AS request_key, captured,
           texts['trackName'] = 'not found' AND texts['trackId'] IS NULL AS missed
    FROM saved_rows WHERE source_name = 'search'
    UNION ALL SELECT 'search', tconst, captured, track_name = 'not found' AND track_id IS NULL FROM enrich_search
    UNION ALL SELECT 'boxoffice', tconst, captured, distributor = 'not found' FROM merge_box_office_store
), misses AS (
    SELECT source_name, request_key, count(*) AS n_before, max(captured) AS missed_at
    FROM starting GROUP BY ALL HAVING bool_and(missed IS TRUE)
), answers AS (
    SELECT source_name, request_key, min(seq) FILTER (NOT missed) AS found_seq,
           arg_min(n_rows, seq) FILTER (NOT missed) AS n_found, max(date_trunc('hour', run_at)) AS answered_at
    FROM usable_answers GROUP BY ALL
)
SELECT source_name, request_key AS tconst,
       CASE WHEN found_seq IS NOT NULL THEN 'found'
            WHEN greatest(missed_at, answered_at) >= '2024-01-01' THEN 'recent'
            ELSE 'due' END AS outcome,
       found_seq AS seq, coalesce(n_found, n_before) AS n_rows, greatest(missed_at, answered_at) AS last_checked,
       if(outcome = 'due', request_url, NULL) AS request_url
FROM misses JOIN candidate_keys USING (source_name, request_key) LEFT JOIN answers USING (source_name, request_key)
