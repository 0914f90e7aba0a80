-- uses: pending_keys
SELECT source_name, request_key,
       row_number() OVER (
           PARTITION BY source_name ORDER BY if(source_name = 'details', request_key, '0')::BIGINT, request_key
       ) AS "position",
       request_url
FROM pending_keys JOIN candidate_keys USING (source_name, request_key)
QUALIFY "position" <= if(source_name = 'search', 1000, 2000)
