-- uses: known_for, clean_names, clean_titles
WITH listed AS (
    SELECT nconst, list(struct_pack(tconst, title_type, primary_title) ORDER BY tconst) AS titles
    FROM known_for JOIN clean_titles USING (tconst) GROUP BY nconst
), people AS (
    SELECT nconst, min(primary_name) AS primary_name, coalesce(any_value(titles), []) AS titles
    FROM clean_names LEFT JOIN listed USING (nconst) GROUP BY nconst
)
SELECT *, to_json(people)::VARCHAR AS record_json FROM people
