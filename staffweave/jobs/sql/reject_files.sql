-- uses: unify_employees, id_survivors, email_keys
SELECT flag_reason, source_system, row_no, benefit_row_no, employee_id, email, department, country
FROM (
    SELECT 'Missing department' AS flag_reason, * FROM unify_employees WHERE department IS NULL
    UNION ALL
    SELECT 'Missing country', * FROM unify_employees WHERE department IS NOT NULL AND country IS NULL
    UNION ALL
    SELECT 'Duplicate employee_id', * FROM unify_employees WHERE department IS NOT NULL AND country IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY employee_id) > 1
    UNION ALL
    SELECT 'Duplicate email', s.* FROM id_survivors s JOIN email_keys USING (email)
    QUALIFY count(*) OVER (PARTITION BY email_key) > 1
)
