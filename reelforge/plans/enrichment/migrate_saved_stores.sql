-- uses: saved_rows
SELECT store_file, row_label, source_name,
       CASE source_name WHEN 'ratings' THEN texts['imdbID']
                        WHEN 'details' THEN coalesce(wholes['id']::VARCHAR, texts['id'])
                        ELSE texts['tconst'] END AS record_key,
       captured, n_values
FROM saved_rows
