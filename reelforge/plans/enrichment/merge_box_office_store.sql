-- uses: saved_rows, enrich_box_office
SELECT store_file, row_label, nullif(texts['tconst'], '–') AS tconst,
       nullif(texts['Release Group'], '–') AS release_group,
       nullif(texts['Rollout'], '–') AS rollout, amounts['Domestic'] AS domestic,
       amounts['AllWorldwide'] AS all_worldwide,
       nullif(texts['Domestic Distributor'], '–') AS distributor, captured
FROM saved_rows WHERE source_name = 'boxoffice'
UNION ALL
SELECT 'new', tconst || ':' || row_no, tconst, release_group, rollout, domestic, all_worldwide, distributor, captured
FROM enrich_box_office
