-- uses: judged_responses
WITH RECURSIVE fields (source_name, seq, run_at, field_path, val) AS (
    SELECT source_name, seq, run_at, NULL::VARCHAR, doc FROM judged_responses
    WHERE source_name <> 'boxoffice' AND http_status = 200
    UNION ALL
    SELECT source_name, seq, run_at,
           if(json_type(val) = 'ARRAY', field_path || '[]', concat_ws('.', field_path, m.key)), m.value
    FROM fields, json_each(val) m WHERE json_type(val) IN ('OBJECT', 'ARRAY')
)
SELECT source_name, field_path,
       CASE coalesce(json_type(val), 'NULL') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null'
            ELSE 'number' END AS json_type,
       count(DISTINCT seq) AS n_responses, min(run_at) AS first_seen, max(run_at) AS last_seen
FROM fields WHERE field_path IS NOT NULL GROUP BY ALL
