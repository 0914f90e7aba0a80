-- uses: person_title_bridge
SELECT title_id AS tconst, nullif(nullif(COLUMNS(* EXCLUDE (title_id)), '\N'), '')
FROM title_akas WHERE title_id IN (SELECT tconst FROM person_title_bridge)
