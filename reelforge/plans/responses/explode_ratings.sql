-- uses: judged_responses
WITH marks AS (
    SELECT request_key AS tconst, r.value ->> 'Source' AS outlet, arg_max(r.value ->> 'Value', r.id) AS mark
    FROM judged_responses, json_each(doc, 'Ratings') r
    WHERE source_name = 'ratings' AND outcome = 'accepted' AND json_type(doc, 'Ratings') = 'ARRAY'
    GROUP BY ALL
)
SELECT *,
       CASE WHEN regexp_full_match(mark, '\d+(\.\d+)?%') THEN mark[:-2]::DOUBLE
            WHEN regexp_full_match(mark, '\d+(\.\d+)?/\d+(\.\d+)?')
                THEN 100 * split_part(mark, '/', 1)::DOUBLE / nullif(split_part(mark, '/', 2)::DOUBLE, 0) END AS score
FROM marks WHERE outlet IS NOT NULL AND mark IS NOT NULL
