WITH credits AS (
    SELECT *, count(*) OVER (PARTITION BY nconst) AS n_titles
    FROM (SELECT DISTINCT nconst, tconst FROM title_principals)
)
SELECT a.nconst AS nconst_a, b.nconst AS nconst_b, count(*) AS n_shared,
       count(*) / (a.n_titles + b.n_titles - count(*)) AS overlap
FROM credits a JOIN credits b ON a.tconst = b.tconst AND a.nconst < b.nconst
GROUP BY a.nconst, b.nconst, a.n_titles, b.n_titles HAVING count(*) >= 3
