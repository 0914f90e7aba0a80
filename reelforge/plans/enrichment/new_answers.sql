-- The accepted response of every candidate that isn't saved.
-- uses: candidate_keys, judged_responses
SELECT * FROM candidate_keys JOIN judged_responses USING (source_name, request_key)
WHERE NOT saved AND outcome = 'accepted'
