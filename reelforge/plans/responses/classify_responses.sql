-- uses: judged_responses
SELECT seq, source_name, request_key, outcome FROM judged_responses
