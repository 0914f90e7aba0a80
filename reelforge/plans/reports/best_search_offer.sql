-- uses: enrich_search
SELECT tconst, o.hit_no, track_id, track_price,
       abs(nullif(regexp_extract(hit ->> 'releaseDate', '^[0-9]{4}'), '')::INTEGER
           - nullif(regexp_extract(start_year, '^[0-9]{4}$'), '')::INTEGER) AS year_gap,
       count(*) OVER (PARTITION BY tconst) AS n_offers
FROM enrich_search o JOIN search_hits h ON request_key = tconst AND h.hit_no = o.hit_no
WHERE strong_match AND o.hit_no > 0
QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY year_gap NULLS LAST, track_price NULLS LAST, o.hit_no) = 1
