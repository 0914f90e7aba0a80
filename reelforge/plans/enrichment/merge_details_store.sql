-- uses: saved_rows, detail_fields
SELECT store_file, row_label, wholes['id'] AS id, texts['title'] AS title, wholes['runtime'] AS runtime,
       wholes['budget'] AS budget, texts['belongs_to_collection.name'] AS collection_name, certificate_code
FROM (
    SELECT store_file, row_label, texts, wholes,
           coalesce(wholes['release.certificate.code']::VARCHAR, texts['release.certificate.code']) AS certificate_code
    FROM saved_rows WHERE source_name = 'details'
    UNION ALL
    SELECT 'new', request_key, texts, wholes, doc ->> '$.release.certificate.code' FROM detail_fields
)
