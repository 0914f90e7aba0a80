-- uses: new_answers, explode_ratings
SELECT request_key AS tconst, seq, doc ->> 'Title' AS title, doc ->> 'Year' AS year_text, doc ->> 'Genre' AS genre,
       doc ->> 'imdbVotes' AS votes_text,
       nullif(regexp_extract(translate(doc ->> 'BoxOffice', '$,-', ''), '^[0-9]{1,18}$'), '')::BIGINT AS box_office,
       (SELECT mark FROM explode_ratings r
            WHERE r.tconst = request_key AND outlet = 'Open Reel Index') AS rating_openreelindex,
       (SELECT mark FROM explode_ratings r
            WHERE r.tconst = request_key AND outlet = 'Ripe Frames') AS rating_ripeframes,
       (SELECT mark FROM explode_ratings r
            WHERE r.tconst = request_key AND outlet = 'Critic Ledger') AS rating_criticledger
FROM new_answers WHERE source_name = 'ratings'
