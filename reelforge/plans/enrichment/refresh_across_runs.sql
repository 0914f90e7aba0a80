-- uses: migrate_saved_stores, candidate_keys, usable_answers
WITH answers AS (
    SELECT *, if(run_at < '2024-01-01', 1, 2) AS run FROM usable_answers
    QUALIFY row_number() OVER (PARTITION BY source_name, request_key ORDER BY run, seq) = 1
), queued AS (
    SELECT source_name, request_key, run, seq, n_rows, if(source_name = 'search', 1000, 2000) AS budget,
           count(*) FILTER (run IS DISTINCT FROM 1) OVER queue AS place_1,
           count(*) FILTER (run IS NULL) OVER queue AS place_2
    FROM candidate_keys LEFT JOIN answers USING (source_name, request_key) WHERE NOT saved
    WINDOW queue AS (
        PARTITION BY source_name ORDER BY if(source_name = 'details', request_key, '0')::BIGINT, request_key
    )
)
SELECT source_name, request_key AS record_key, run AS stored_by, seq, coalesce(n_rows, 0) AS n_rows,
       if(run IS DISTINCT FROM 1 AND place_1 <= budget, place_1, NULL) AS position_1,
       if(run IS NULL AND place_2 <= budget, place_2, NULL) AS position_2
FROM queued
UNION ALL
SELECT source_name, record_key, 0, NULL, count(*), NULL, NULL
FROM migrate_saved_stores WHERE record_key IS NOT NULL GROUP BY source_name, record_key
