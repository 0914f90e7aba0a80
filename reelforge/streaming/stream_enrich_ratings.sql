-- uses: enrich_ratings
SELECT * FROM enrich_ratings
