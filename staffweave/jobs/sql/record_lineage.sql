-- uses: email_survivors
WITH by_id AS (
    SELECT * FROM id_survivors LEFT JOIN email_keys USING (email)
), by_email AS (
    SELECT * FROM email_survivors LEFT JOIN email_keys USING (email)
)
SELECT e.source_system, e.row_no, e.employee_id,
    CASE
        WHEN e.department IS NULL THEN 'missing_department'
        WHEN e.country IS NULL THEN 'missing_country'
        WHEN (e.source_system, e.row_no) != (i.source_system, i.row_no) THEN 'merged_by_id'
        WHEN (e.source_system, e.row_no) != (g.source_system, g.row_no) THEN 'merged_by_email'
        ELSE 'kept'
    END AS fate,
    g.source_system AS golden_source_system, g.row_no AS golden_row_no, g.employee_id AS golden_employee_id
FROM stage_employees e
LEFT JOIN (by_id i JOIN by_email g ON g.email_key IS NOT DISTINCT FROM i.email_key)
    ON coalesce(i.employee_id, '') = if(e.department IS NULL OR e.country IS NULL, NULL, coalesce(e.employee_id, ''))
