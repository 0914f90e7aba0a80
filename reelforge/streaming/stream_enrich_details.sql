-- uses: enrich_details
SELECT enrich_details.*, doc ->> '$.release.certificate.code' AS certificate_code
FROM enrich_details JOIN detail_fields USING (seq)
