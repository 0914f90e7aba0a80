WITH landed_exports AS (
    SELECT file_path[7:] AS file_name, try_strptime(file_path[17:26], '%m_%d_%Y')::DATE AS export_date
    FROM local_files WHERE regexp_full_match(file_path, '/data/movie_ids_\d\d_\d\d_\d{4}\.json\.gz')
)
SELECT run_date, strftime(run_date - 1, 'movie_ids_%m_%d_%Y.json.gz') AS export_file,
       EXISTS (FROM landed_exports WHERE export_date = run_date - 1) AS landed,
       (SELECT arg_max(file_name, export_date) FROM landed_exports WHERE export_date < run_date) AS newest_landed
FROM (SELECT DISTINCT run_at::DATE AS run_date FROM responses)
