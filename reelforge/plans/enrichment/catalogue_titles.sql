-- The titles that are to be enriched.
-- uses: clean_titles
SELECT * FROM clean_titles
