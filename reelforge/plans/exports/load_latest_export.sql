-- uses: export_entries
SELECT * EXCLUDE (export_no) FROM export_entries WHERE export_no = (SELECT max(export_no) FROM export_days)
