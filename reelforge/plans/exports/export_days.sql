-- The files that are exports, with their date and their place in date order.
SELECT *, row_number() OVER (ORDER BY export_date) AS export_no
FROM (
    SELECT DISTINCT export_file, try_strptime(export_file[11:20], '%m_%d_%Y')::DATE AS export_date
    FROM export_lines WHERE regexp_full_match(export_file, 'movie_ids_\d\d_\d\d_\d{4}\.json\.gz')
)
WHERE export_date >= DATE '0001-01-01'
