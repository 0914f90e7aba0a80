-- The release rows of every box-office page, by its seq.
-- page_landmarks says of each page whether it has the totals heading and the facts' anchor text.
-- uses: audit_redirects
-- uses: extract_page_tables, extract_release_totals, extract_page_facts, page_landmarks
WITH table_rows AS (
    SELECT seq, row_number() OVER (PARTITION BY seq ORDER BY table_no, row_no)::INTEGER AS row_no,
           last(cell_text ORDER BY col_no) FILTER (header IN ('Release Group', 'Area')) AS release_group,
           last(cell_text ORDER BY col_no) FILTER (header IN ('Rollout', 'Release Date')) AS rollout,
           last(cell_text ORDER BY col_no) FILTER (header IN ('Domestic', 'Gross')) AS domestic,
           last(cell_text ORDER BY col_no) FILTER (header = 'Worldwide') AS worldwide
    FROM extract_page_tables ANTI JOIN audit_redirects USING (seq) GROUP BY seq, table_no, extract_page_tables.row_no
), release_rows AS (
    FROM table_rows
    UNION ALL BY NAME
    SELECT seq, 0 AS row_no, 'Original Release' AS release_group FROM page_landmarks
    WHERE seq NOT IN (SELECT seq FROM table_rows WHERE release_group = 'Original Release')
), totals AS (
    SELECT seq, arg_max(fact_value, pair_no) FILTER (fact_name = 'AllDomestic') AS all_domestic,
           arg_max(fact_value, pair_no) FILTER (fact_name = 'AllWorldwide') AS all_worldwide
    FROM extract_release_totals GROUP BY seq
), facts AS (
    SELECT seq, arg_max(fact_value, pair_no) FILTER (fact_name = 'Domestic Distributor') AS distributor,
           arg_max(fact_value, pair_no) FILTER (fact_name = 'Budget') AS budget,
           arg_max(fact_value, pair_no) FILTER (fact_name = 'Earliest Release Date') AS earliest_release
    FROM extract_page_facts JOIN page_landmarks USING (seq) WHERE has_heading GROUP BY seq
), page_facts AS (
    SELECT * REPLACE (if(has_heading AND has_anchor, distributor, 'not found') AS distributor),
           'Original Release' AS release_group
    FROM page_landmarks LEFT JOIN totals USING (seq) LEFT JOIN facts USING (seq)
), cleaned AS (
    SELECT seq, row_no, nullif(COLUMNS(['release_group', 'rollout', 'distributor', 'earliest_release']), '–'),
           nullif(regexp_extract(translate(
               COLUMNS(['domestic', 'worldwide', 'all_domestic', 'all_worldwide', 'budget']), '$,-', ''
           ), '^[0-9]{1,18}$'), '')::BIGINT
    FROM (FROM release_rows LEFT JOIN page_facts USING (seq, release_group))
)
FROM cleaned
