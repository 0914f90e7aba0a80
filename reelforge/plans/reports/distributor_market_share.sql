-- uses: primary_releases
WITH totals AS (
    SELECT try_cast(start_year AS INTEGER) AS release_year,
           coalesce(nullif(trim(distributor, ' '), ''), 'not found') AS distributor,
           count(*) AS n_films, sum(all_domestic)::BIGINT AS gross
    FROM primary_releases JOIN title_basics USING (tconst)
    WHERE all_domestic IS NOT NULL AND regexp_full_match(start_year, '[0-9]{4}') GROUP BY 1, 2
)
SELECT *, gross / nullif(sum(gross) OVER (PARTITION BY release_year), 0) AS gross_share,
       rank() OVER (PARTITION BY release_year ORDER BY gross DESC)::INTEGER AS year_rank
FROM totals
