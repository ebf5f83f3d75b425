SELECT file_id, source_system, file_path, min(file_id) OVER same_bytes AS first_file_id,
    count(*) OVER same_bytes AS copies
FROM source_files
WHERE octet_length(content) > 0
WINDOW same_bytes AS (PARTITION BY source_system, content)
QUALIFY file_id != first_file_id
