-- uses: enrich_search
SELECT * FROM enrich_search
