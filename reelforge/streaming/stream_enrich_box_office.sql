-- uses: enrich_box_office
SELECT * FROM enrich_box_office
