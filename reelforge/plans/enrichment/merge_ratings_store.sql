-- uses: saved_rows, enrich_ratings
WITH saved AS (
    SELECT *, [r FOR r IN json_extract(texts['Ratings'], '$[*]') IF (r ->> 'Value') IS NOT NULL] AS marks
    FROM saved_rows WHERE source_name = 'ratings' AND texts['Title'] IS NOT NULL AND texts['imdbID'] IS NOT NULL
)
SELECT store_file, row_label, texts['imdbID'] AS tconst, texts['Title'] AS title, amounts['BoxOffice'] AS box_office,
       [r ->> 'Value' FOR r IN marks IF (r ->> 'Source') = 'Open Reel Index'][-1] AS rating_openreelindex,
       [r ->> 'Value' FOR r IN marks IF (r ->> 'Source') = 'Ripe Frames'][-1] AS rating_ripeframes,
       [r ->> 'Value' FOR r IN marks IF (r ->> 'Source') = 'Critic Ledger'][-1] AS rating_criticledger
FROM saved
UNION ALL
SELECT 'new', tconst, tconst, title, box_office, rating_openreelindex, rating_ripeframes, rating_criticledger
FROM enrich_ratings
