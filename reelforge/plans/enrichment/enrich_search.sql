-- uses: search_hits
WITH numbers AS (
    SELECT *, try_cast((hit -> 'trackId')::VARCHAR AS DOUBLE) AS id_number,
           try_cast((hit -> 'trackPrice')::VARCHAR AS DOUBLE) AS track_price
    FROM search_hits
)
SELECT request_key AS tconst, hit_no, primary_title AS "name",
       if(id_number % 1 = 0, try_cast(hit ->> 'trackId' AS BIGINT), NULL) AS track_id,
       if(hit_no = 0, 'not found', hit ->> 'trackName') AS track_name, hit ->> 'artistName' AS artist_name,
       track_price, (primary_title = track_name) IS TRUE AS strong_match,
       final_url AS search_url, date_trunc('hour', run_at) AS captured
FROM numbers
