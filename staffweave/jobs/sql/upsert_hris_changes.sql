-- uses: employee_roster, clean_changes
WITH deciding AS (
    SELECT * FROM clean_changes WHERE employee_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT employee_id, first_name, last_name, email, department, role, hire_date, country, employment_type, manager_id,
    change_id AS last_change_id
FROM (
    SELECT * FROM deciding WHERE change_type IS DISTINCT FROM 'leave'
    UNION ALL BY NAME
    SELECT * FROM employee_roster ANTI JOIN deciding USING (employee_id) WHERE company_origin = 'GT'
)
