-- The pairs of the bridge whose title exists.
-- uses: person_title_bridge
SELECT * FROM person_title_bridge SEMI JOIN title_basics USING (tconst)
