-- uses: stage_employees
SELECT employee_id, company_origin, row_no, first_name, last_name, concat_ws(' ', first_name, last_name) AS name,
    email, department, role, hire_date, country, employment_type, manager_id,
    count(*) OVER (PARTITION BY employee_id) AS row_count
FROM stage_employees
WHERE employee_id IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY employee_id)
