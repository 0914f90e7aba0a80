-- Each film's first primary release row.
-- uses: enrich_box_office
SELECT * FROM enrich_box_office WHERE release_group = 'Original Release'
QUALIFY row_no = min(row_no) OVER (PARTITION BY tconst)
