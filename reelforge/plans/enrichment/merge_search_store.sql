-- uses: saved_rows, enrich_search
SELECT store_file, row_label, texts['tconst'] AS tconst, texts['name'] AS "name", texts['trackName'] AS track_name,
       try_cast(texts['trackPrice'] AS DOUBLE) AS track_price, captured, ("name" = track_name) IS TRUE AS strong_match
FROM saved_rows WHERE source_name = 'search'
UNION ALL
SELECT 'new', tconst || ':' || hit_no, tconst, "name", track_name, track_price, captured, strong_match
FROM enrich_search
