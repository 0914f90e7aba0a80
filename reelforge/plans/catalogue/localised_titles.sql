-- uses: clean_titles
SELECT tconst, region_code,
       first(title ORDER BY alias_types IS DISTINCT FROM 'display',
             nullif(regexp_extract(ordering_no, '^[0-9]{1,18}$'), '')::BIGINT NULLS LAST, title) AS local_title,
       count(DISTINCT title) AS n_names, local_title IS DISTINCT FROM primary_title AS differs
FROM title_akas JOIN clean_titles ON tconst = title_id
WHERE title NOT IN ('\N', '') AND region_code NOT IN ('\N', '')
GROUP BY tconst, region_code, primary_title
