-- uses: extract_page_links
WITH links AS (
    SELECT *,
           trim(regexp_replace(regexp_replace(href, '(?s)[?#].*', ''), '^([A-Za-z]+:)?//[^/]*', ''), '/') AS file_name
    FROM extract_page_links WHERE source_name = 'index' AND ends_with(href, 'gz')
)
SELECT regexp_extract(string_split(file_name, '/')[-1], '^(.+?)(\.[^.]+){0,2}$', 1) AS dataset, href AS url, file_name,
       '/data/' || file_name IN (SELECT file_path FROM local_files) AS landed
FROM links
QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY seq DESC, link_no DESC) = 1
