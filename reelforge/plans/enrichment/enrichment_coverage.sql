-- uses: pending_keys
WITH states AS (
    SELECT source_name, saved, n_attempts,
           unnest(['all', if(regexp_full_match(start_year, '[0-9]{4}'), start_year[:3] || '0s', 'unknown')]) AS "decade"
    FROM candidate_keys LEFT JOIN pending_keys USING (source_name, request_key) WHERE source_name <> 'details'
)
SELECT source_name, "decade", count(*) AS n_candidates, count(*) FILTER (saved) AS n_saved,
       count(*) FILTER (NOT saved AND n_attempts IS NULL) AS n_accepted, count(*) FILTER (n_attempts > 0) AS n_tried,
       count(*) FILTER (n_attempts = 0) AS n_untried, (n_saved + n_accepted) / n_candidates AS done_share
FROM states GROUP BY source_name, "decade"
