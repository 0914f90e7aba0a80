-- uses: clean_titles
WITH episodes AS (
    SELECT parent_tconst,
           nullif(regexp_extract(season_number, '^[0-9]{1,9}$'), '')::INTEGER AS season,
           nullif(regexp_extract(episode_number, '^[0-9]{1,9}$'), '')::INTEGER AS episode,
           nullif(regexp_extract(runtime_minutes, '^[0-9]{1,9}$'), '')::INTEGER AS runtime,
           count(*) OVER (PARTITION BY parent_tconst, season, episode) AS copies
    FROM title_episode LEFT JOIN clean_titles USING (tconst) WHERE parent_tconst NOT IN ('\N', '')
)
SELECT parent_tconst, season, primary_title AS series_title, count(*) AS n_episodes, max(episode) AS last_episode,
       coalesce(max(episode), 0) - count(DISTINCT nullif(episode, 0)) AS n_missing,
       count(DISTINCT episode) FILTER (copies > 1) AS n_repeated, sum(runtime)::BIGINT AS total_minutes
FROM episodes LEFT JOIN clean_titles ON tconst = parent_tconst GROUP BY ALL
