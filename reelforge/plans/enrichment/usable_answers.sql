-- Every usable response, with how many rows it gives and whether all of them say 'not found'.
-- uses: judged_responses, release_rows_by_page
WITH answers AS (
    SELECT *, if(try_cast(doc ->> 'resultCount' AS DOUBLE) > 0, json_extract(doc, '$.results[*]'), []) AS hits
    FROM judged_responses WHERE outcome IN ('accepted', 'repeat')
), pages AS (
    SELECT seq, count(*) AS n_releases, bool_and(distributor IS NOT DISTINCT FROM 'not found') AS unknown
    FROM release_rows_by_page GROUP BY seq
)
SELECT source_name, request_key, seq, run_at,
       CASE source_name WHEN 'search' THEN greatest(len(hits), 1) WHEN 'boxoffice' THEN n_releases ELSE 1 END AS n_rows,
       coalesce(unknown, len(
           [hit FOR hit IN hits IF (hit ->> 'trackName') IS DISTINCT FROM 'not found' OR (hit ->> 'trackId') IS NOT NULL]
       ) = 0) AS missed
FROM answers LEFT JOIN pages USING (seq)
