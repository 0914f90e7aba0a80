-- uses: pending_keys
SELECT source_name, request_key, n_attempts,
       row_number() OVER (
           PARTITION BY source_name
           ORDER BY n_attempts, if(source_name = 'details', request_key, '0')::BIGINT, request_key
       ) AS "position",
       ceil("position" / if(source_name = 'details', 100, 500))::BIGINT AS run_no
FROM pending_keys
