-- uses: clean_names
SELECT DISTINCT nconst, unnest(coalesce(string_split(known_for_titles, ','), [NULL])) AS tconst FROM clean_names
