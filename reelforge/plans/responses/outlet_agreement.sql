-- uses: explode_ratings
SELECT a.outlet AS outlet_a, b.outlet AS outlet_b, count(*) AS n_titles, avg(a.score) AS mean_a, avg(b.score) AS mean_b,
       avg(abs(a.score - b.score)) AS mean_abs_gap,
       if(count(*) >= 3 AND count(DISTINCT a.score) > 1 AND count(DISTINCT b.score) > 1, corr(a.score, b.score), NULL)
           AS correlation
FROM explode_ratings a JOIN explode_ratings b ON a.tconst = b.tconst AND a.outlet < b.outlet
WHERE a.score IS NOT NULL AND b.score IS NOT NULL GROUP BY ALL
