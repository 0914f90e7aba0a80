-- Every cell of the readable saved files, with its JSON type, its text, and its value if that is a whole number.
-- A column without cells has one row with a null label.
WITH files AS (
    SELECT store_file, source_name, if(json_valid(store_json), store_json, NULL)::JSON AS doc FROM saved_stores
), file_columns AS (
    SELECT store_file, source_name, unnest(json_keys(doc)) AS column_name, unnest(json_extract(doc, '$.*')) AS cells
    FROM files WHERE json_type(doc) = 'OBJECT' AND list_has_all(['OBJECT'], json_type(doc, '$.*'))
), file_cells AS (
    SELECT * EXCLUDE (cells), unnest(if(json_keys(cells) = [], [NULL], json_keys(cells))) AS row_label,
           unnest(json_extract(cells, '$.*')) AS cell
    FROM file_columns
)
SELECT *, nullif(json_type(cell), 'NULL') AS kind, cell ->> '$' AS cell_text,
       if(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND try_cast(cell_text AS DOUBLE) % 1 = 0,
          try_cast(cell_text AS BIGINT), NULL) AS whole
FROM file_cells
