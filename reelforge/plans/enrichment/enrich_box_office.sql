-- uses: new_answers, release_rows_by_page
SELECT request_key AS tconst, row_no, release_group, rollout, domestic, worldwide, all_domestic, all_worldwide,
       distributor, budget, earliest_release, final_url AS search_url, date_trunc('hour', run_at) AS captured
FROM new_answers JOIN release_rows_by_page USING (seq)
