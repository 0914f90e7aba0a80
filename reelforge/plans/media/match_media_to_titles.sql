-- uses: clean_titles
WITH files AS (
    SELECT file_path, string_split(file_path, '/')[5][:-8] AS folder_title,
           try_cast(string_split(file_path, '/')[5][-5:-2] AS INTEGER) AS folder_year
    FROM local_files WHERE regexp_full_match(file_path, '/media/[^/]+/movies/[^/]+ \([0-9]{4}\)/[^/]+')
), forms AS (
    SELECT spelling, translate(regexp_replace(spelling, '[^[:alnum:][:^ascii:]]', '', 'g'),
                               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS form
    FROM (SELECT folder_title AS spelling FROM files UNION SELECT primary_title FROM clean_titles)
), films AS (
    SELECT tconst, form, try_cast(start_year AS INTEGER) AS film_year FROM clean_titles
    JOIN forms ON spelling = primary_title
    WHERE title_type = 'movie' AND form <> '' AND regexp_full_match(start_year, '[0-9]{4}')
)
SELECT file_path, folder_title, folder_year, first(tconst ORDER BY abs(film_year - folder_year), tconst) AS tconst,
       count(tconst) AS n_candidates
FROM files JOIN forms ON spelling = folder_title
LEFT JOIN films ON films.form = forms.form AND abs(film_year - folder_year) <= 1
GROUP BY file_path, folder_title, folder_year
