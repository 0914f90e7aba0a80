-- The rows of the people dump that are in the cohort.
-- uses: clean_names
SELECT * FROM clean_names n
WHERE contains(known_for_titles, 'tt')
  AND EXISTS (FROM wanted w WHERE w.primary_name = n.primary_name OR contains(n.known_for_titles, w.tconst))
