-- uses: upsert_hris_changes
SELECT * FROM upsert_hris_changes
