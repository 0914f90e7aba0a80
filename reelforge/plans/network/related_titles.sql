-- uses: known_for
SELECT a.tconst, row_number() OVER (PARTITION BY a.tconst ORDER BY count(*) DESC, b.tconst)::INTEGER AS "position",
       b.tconst AS related_tconst, count(*) AS n_people
FROM known_for a JOIN known_for b ON a.nconst = b.nconst AND a.tconst <> b.tconst
GROUP BY a.tconst, b.tconst QUALIFY "position" <= 5
