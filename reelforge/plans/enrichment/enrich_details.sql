-- uses: detail_fields
SELECT request_key::BIGINT AS id, seq, texts['imdb_id'] AS imdb_id, texts['title'] AS title,
       texts['release_date'] AS release_date, wholes['runtime'] AS runtime, wholes['budget'] AS budget,
       wholes['revenue'] AS revenue, numbers['vote_average'] AS vote_average,
       wholes['belongs_to_collection.id'] AS collection_id, texts['belongs_to_collection.name'] AS collection_name,
       if(json_type(doc, 'genres') = 'ARRAY',
          [if(json_type(g, 'name') = 'VARCHAR', g ->> 'name', NULL) FOR g IN json_extract(doc, '$.genres[*]')], NULL)
           AS genre_names
FROM detail_fields
