SELECT source_name, request_key, count(*) AS n_attempts,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS n_failures,
       min(seq) FILTER (http_status = 200) AS first_success_seq, max(seq) AS last_seq,
       last(http_status ORDER BY seq) AS last_status, count(*) FILTER (successes_from_here = 0) AS failure_streak
FROM (
    SELECT *, count(*) FILTER (http_status = 200) OVER (PARTITION BY source_name, request_key ORDER BY seq DESC)
           AS successes_from_here
    FROM responses WHERE request_key IS NOT NULL
)
GROUP BY ALL
