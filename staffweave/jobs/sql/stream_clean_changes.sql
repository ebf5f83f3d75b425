-- uses: clean_changes
SELECT *,
    CASE
        WHEN employee_id IS NULL THEN 'Missing employee_id'
        WHEN change_type = 'leave' THEN NULL
        WHEN department IS NULL THEN 'Missing department'
        WHEN country IS NULL THEN 'Missing country'
    END AS flag_reason
FROM clean_changes
