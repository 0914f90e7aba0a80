-- uses: candidate_keys, judged_responses
SELECT source_name, request_key, count(seq) AS n_attempts, last(http_status ORDER BY seq) AS last_status
FROM candidate_keys LEFT JOIN judged_responses USING (source_name, request_key)
WHERE NOT saved GROUP BY ALL HAVING count(*) FILTER (outcome = 'accepted') = 0
