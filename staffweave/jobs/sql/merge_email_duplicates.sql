-- uses: id_survivors, email_keys
SELECT first(employee_id ORDER BY employee_id NULLS LAST) AS employee_id,
    first(email ORDER BY employee_id NULLS LAST) AS email,
    any_value(COLUMNS([
        'first_name', 'last_name', 'department', 'role', 'hire_date', 'country', 'employment_type',
        'salary_usd_annual', 'plan_type'
    ]) ORDER BY employee_id NULLS LAST),
    count(*) AS members
FROM id_survivors LEFT JOIN email_keys USING (email)
GROUP BY if(email_key != '', 'address ' || email_key, concat('row ', source_system, row_no))
