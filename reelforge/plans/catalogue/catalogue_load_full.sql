-- uses: person_title_bridge, clean_names, clean_titles
SELECT DISTINCT nconst, tconst, primary_name, birth_year, death_year, primary_profession,
       title_type, primary_title, start_year, genres
FROM person_title_bridge JOIN clean_names USING (nconst) JOIN clean_titles USING (tconst)
