SELECT source_name, run_at, count(*) AS n_attempts, count(*) FILTER (http_status IS DISTINCT FROM 200) AS n_errors,
       count(DISTINCT request_key) AS n_keys, stop AS first_failure_seq,
       count(*) FILTER (stop IS NULL OR seq < stop) AS n_before_failure
FROM (
    SELECT *, min(seq) FILTER (http_status IS DISTINCT FROM 200) OVER (PARTITION BY source_name, run_at) AS stop
    FROM responses
)
GROUP BY ALL
