-- The hits of each new search answer as JSON, or one empty hit numbered 0.
-- uses: new_answers
WITH answers AS (
    SELECT *, if(try_cast(doc ->> 'resultCount' AS DOUBLE) > 0, json_extract(doc, '$.results[*]'), []) AS hits
    FROM new_answers WHERE source_name = 'search'
)
SELECT * EXCLUDE (hits), unnest(if(len(hits) = 0, [0], range(1, len(hits) + 1)))::INTEGER AS hit_no, unnest(hits) AS hit
FROM answers
