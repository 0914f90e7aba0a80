-- uses: clean_names
WITH items AS (
    SELECT *, unnest(string_split(known_for_titles, ',')) AS item FROM clean_names
    WHERE contains(known_for_titles, 'tt')
), flagged AS (
    SELECT nconst, item,
           EXISTS (FROM wanted w WHERE w.primary_name = i.primary_name) AS named,
           EXISTS (FROM wanted w WHERE w.tconst = i.item) AS token,
           EXISTS (FROM wanted w WHERE contains(i.known_for_titles, w.tconst)) AS part
    FROM items i
)
SELECT nconst, bool_or(named) AS by_name, bool_or(token) AS by_token, bool_or(part) AS by_substring,
       bool_or(named OR token) AS in_cohort, (count(DISTINCT item) FILTER (token))::INTEGER AS n_wanted
FROM flagged GROUP BY nconst HAVING bool_or(named OR token OR part)
