-- uses: clean_names
SELECT nconst, count(*) AS n_rows, count(DISTINCT n) AS n_distinct,
       count(DISTINCT [birth_year, death_year, primary_name, primary_profession]) AS n_people,
       CASE WHEN n_distinct = 1 THEN 'copies' WHEN n_people > 1 THEN 'conflict' ELSE 'lists_differ' END AS kind,
       if(count(DISTINCT [birth_year]) > 1, ['birth_year'], [])
           || if(count(DISTINCT [death_year]) > 1, ['death_year'], [])
           || if(count(DISTINCT [primary_name]) > 1, ['primary_name'], [])
           || if(count(DISTINCT [primary_profession]) > 1, ['primary_profession'], []) AS conflicting_columns
FROM clean_names n GROUP BY nconst HAVING count(*) > 1
