-- uses: dump_cells
WITH links AS (
    SELECT table_name || '.' || column_name AS reference_name,
           unnest(if(column_name = 'known_for_titles' AND cell IS NOT NULL, string_split(cell, ','), [cell])) AS target
    FROM dump_cells
    WHERE reference_name IN ('name_basics.known_for_titles', 'title_akas.title_id', 'title_episode.tconst',
                             'title_episode.parent_tconst', 'title_principals.tconst', 'title_principals.nconst')
), checked AS (
    SELECT *, if(reference_name = 'title_principals.nconst', target NOT IN (SELECT nconst FROM name_basics),
                 target NOT IN (SELECT tconst FROM title_basics)) AS dangles
    FROM links
)
SELECT reference_name, count(*) - count(target) AS n_null, count(target) AS n_references,
       count(target) FILTER (dangles) AS n_dangling, count(DISTINCT target) FILTER (dangles) AS n_dangling_keys
FROM checked GROUP BY ALL
