-- uses: cohort_rows, dump_rows
WITH extracts (table_name, key_name) AS (
    VALUES ('name_basics', NULL), ('title_basics', 'tconst'), ('title_akas', 'title_id'),
           ('title_episode', 'parent_tconst'), ('title_principals', 'tconst')
), kept AS (
    SELECT 'name_basics' AS table_name, list_value(*COLUMNS(*)) AS cells FROM cohort_rows
    UNION ALL
    SELECT table_name, map_values(cells) FROM dump_rows JOIN extracts USING (table_name)
    WHERE cells[key_name] IN (SELECT unnest(string_split(known_for_titles, ',')) FROM cohort_rows)
)
SELECT table_name, count(cells) AS n_rows,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS n_null_cells,
       coalesce(sum(list_sum([length(c) FOR c IN cells])), 0)::BIGINT AS n_chars
FROM extracts LEFT JOIN kept USING (table_name)
GROUP BY ALL
