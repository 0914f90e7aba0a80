-- uses: judged_responses
SELECT request_key AS tconst, seq, run_at, doc ->> 'imdbRating' AS rating_text, doc ->> 'imdbVotes' AS votes_text,
       count(DISTINCT run_at) OVER title AS n_runs, count(DISTINCT [rating_text, votes_text]) OVER title > 1 AS changed
FROM judged_responses WHERE source_name = 'ratings' AND outcome IN ('accepted', 'repeat')
WINDOW title AS (PARTITION BY request_key)
QUALIFY row_number() OVER (title ORDER BY run_at DESC, seq DESC) = 1
