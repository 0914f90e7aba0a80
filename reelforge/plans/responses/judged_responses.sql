-- Every enrichment response with its outcome, and its body as doc if that is a JSON object.
WITH docs AS (
    SELECT *, http_status IS DISTINCT FROM 200 AS failed,
           if(json_valid(body) AND regexp_matches(body, '^\s*\{'), body, NULL)::JSON AS doc
    FROM responses WHERE source_name IN ('ratings', 'details', 'search', 'boxoffice')
), screened AS (
    SELECT *,
           CASE WHEN failed THEN 'failed'
                WHEN source_name = 'ratings' AND bool_or(failed) OVER (PARTITION BY source_name, run_at ORDER BY seq)
                    THEN 'after_quota'
                WHEN request_key IS NULL THEN 'no_key'
                WHEN source_name <> 'boxoffice' AND doc IS NULL THEN 'malformed'
                WHEN source_name = 'ratings' AND ((doc ->> 'Title') IS NULL OR (doc ->> 'imdbID') IS NULL)
                     THEN 'no_result'
           END AS defect
    FROM docs
)
SELECT *, coalesce(
    defect, if(seq = min(seq) OVER (PARTITION BY source_name, request_key, defect), 'accepted', 'repeat')
) AS outcome
FROM screened
