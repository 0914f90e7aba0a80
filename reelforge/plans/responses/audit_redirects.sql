WITH paths AS (
    SELECT *, regexp_replace(regexp_replace(final_url, '(?s)[?#].*', ''), '^([A-Za-z]+:)?//[^/]*', '') AS url_path
    FROM responses WHERE source_name = 'boxoffice' AND http_status = 200
)
SELECT seq, request_key, final_url,
       regexp_replace([s FOR s IN string_split(url_path, '/') IF s <> ''][-1], '(.)\.[^.]+$', '\1') AS landed_stem
FROM paths WHERE (landed_stem = request_key) IS NOT TRUE
