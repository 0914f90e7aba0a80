-- Every row of the five dumps as a map from column name to cell, missing cells being null.
WITH raw AS (
    SELECT 'name_basics' AS table_name, to_json(t) AS doc FROM name_basics t
    UNION ALL SELECT 'title_basics', to_json(t) FROM title_basics t
    UNION ALL SELECT 'title_akas', to_json(t) FROM title_akas t
    UNION ALL SELECT 'title_episode', to_json(t) FROM title_episode t
    UNION ALL SELECT 'title_principals', to_json(t) FROM title_principals t
)
SELECT table_name, map(json_keys(doc), [nullif(nullif(c, '\N'), '') FOR c IN json_extract_string(doc, '$.*')]) AS cells
FROM raw
