-- The winning line of every export and id.
-- uses: export_days
WITH docs AS (
    SELECT *, if(json_valid(line_text), line_text, NULL)::JSON AS doc
    FROM export_lines JOIN export_days USING (export_file)
)
SELECT try_cast(doc ->> 'id' AS BIGINT) AS id,
       if(json_type(doc, 'original_title') = 'VARCHAR', doc ->> 'original_title', NULL) AS original_title,
       if(json_type(doc, 'popularity') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
          doc ->> 'popularity', NULL)::DOUBLE AS popularity,
       if(json_type(doc, 'adult') = 'BOOLEAN', doc ->> 'adult', NULL)::BOOLEAN AS adult,
       if(json_type(doc, 'video') = 'BOOLEAN', doc ->> 'video', NULL)::BOOLEAN AS video,
       export_date, export_no
FROM docs
WHERE json_type(doc, 'id') IN ('BIGINT', 'UBIGINT') AND id IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY export_no, id)
