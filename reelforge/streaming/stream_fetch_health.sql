SELECT source_name, run_at::DATE AS run_date, count(*) AS n_attempts,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS n_errors, count(*) - count(http_status) AS n_timeouts,
       n_errors / n_attempts AS error_share, if(source_name = 'ratings', n_attempts / 1000, NULL) AS quota_share
FROM responses GROUP BY source_name, run_date
