-- The typed fields of each new details payload; a value of another JSON type is null.
-- uses: new_answers
WITH fields AS (
    SELECT request_key, seq, doc, field, json_type(doc, '$.' || field) AS kind, doc ->> ('$.' || field) AS val
    FROM new_answers,
         unnest(['id', 'imdb_id', 'title', 'release_date', 'runtime', 'budget', 'revenue', 'vote_average',
                 'belongs_to_collection.id', 'belongs_to_collection.name']) AS wanted_fields (field)
    WHERE source_name = 'details'
), typed AS (
    SELECT *, if(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'), val, NULL)::DOUBLE AS amount FROM fields
)
SELECT request_key, seq, doc,
       map_from_entries(list((field, if(kind = 'VARCHAR', val, NULL)))) AS texts,
       map_from_entries(list((field, amount))) AS numbers,
       map_from_entries(list((field, if(amount % 1 = 0, try_cast(val AS BIGINT), NULL)))) AS wholes
FROM typed GROUP BY ALL
