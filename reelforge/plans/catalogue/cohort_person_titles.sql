-- uses: cohort_rows, clean_titles
SELECT DISTINCT nconst, tconst, primary_name, birth_year, death_year, primary_profession,
       title_type, primary_title, start_year, genres
FROM (SELECT nconst, unnest(string_split(known_for_titles, ',')) AS tconst FROM cohort_rows)
JOIN cohort_rows USING (nconst)
JOIN clean_titles USING (tconst)
