-- uses: dump_rows
SELECT table_name,
       CASE WHEN list_bool_or([e.value IS NULL FOR e IN map_entries(cells)
                               IF e.key IN ('nconst', 'tconst', 'title_id', 'parent_tconst')]) THEN 'missing_key'
            WHEN list_bool_or([NOT regexp_full_match(e.value, '-?[0-9]{1,18}(\.0+)?') FOR e IN map_entries(cells)
                               IF regexp_matches(e.key, '^is_|_(year|minutes|no|number)$')]) THEN 'bad_number'
            ELSE 'accepted' END AS outcome,
       count(*) AS n_rows, count(DISTINCT map_values(cells)) AS n_distinct
FROM dump_rows GROUP BY 1, 2
