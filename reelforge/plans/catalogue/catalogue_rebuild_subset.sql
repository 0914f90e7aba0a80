-- uses: cohort_person_titles
SELECT * FROM cohort_person_titles
