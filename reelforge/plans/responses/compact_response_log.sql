SELECT min(seq) AS seq, source_name, request_key, http_status, run_at::DATE AS run_date, strlen(body) AS body_bytes,
       count(*) AS n_copies
FROM responses GROUP BY source_name, request_key, http_status, final_url, body, run_at
