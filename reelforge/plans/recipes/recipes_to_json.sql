WITH fields AS (
    SELECT line_id, string_split(line_text, '|') AS f, if(json_valid(f[3]), f[3], NULL)::JSON AS doc FROM recipe_lines
), good AS (
    SELECT line_id, try_cast(f[1] AS BIGINT) AS recipe_id, f[2] AS recipe_name,
           [{'title': i ->> 'title', 'quantity': i ->> 'quantity'} FOR i IN json_extract(doc, '$[*]')] AS ingredients
    FROM fields
    WHERE len(f) = 3 AND regexp_full_match(f[1], ' *[0-9]{1,18} *')
      AND json_type(doc) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(doc, '$[*]'))
)
SELECT *, to_json(struct_pack(recipe_id, recipe_name, ingredients2 := ingredients))::VARCHAR AS record_json FROM good
