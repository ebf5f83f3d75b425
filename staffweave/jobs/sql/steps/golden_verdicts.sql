-- For every golden employee and check, whether the employee fails it.
-- uses: email_survivors
UNPIVOT (
    SELECT employee_id, company_origin, department,
        employee_id IS NULL AS "not_null:employee_id",
        email IS NULL AS "not_null:email",
        first_name IS NULL AS "not_null:first_name",
        last_name IS NULL AS "not_null:last_name",
        department IS NULL AS "not_null:department",
        country IS NULL AS "not_null:country",
        count(*) OVER (PARTITION BY employee_id) > 1 AS "unique:employee_id",
        count(*) OVER (PARTITION BY email) > 1 AS "unique:email",
        (employment_type NOT IN ('Full-Time', 'Part-Time', 'Contractor')) IS TRUE AS "in_set:employment_type",
        (currency NOT IN ('USD', 'EUR', 'GBP')) IS TRUE AS "in_set:currency",
        regexp_full_match(employee_id, '(GT|AC)-[0-9]{6}') IS NOT TRUE AS "regex:employee_id",
        regexp_full_match(email, '[\w.+-]+@[\w-]+\.[\w.]+') IS NOT TRUE AS "regex:email",
        (salary_usd_annual NOT BETWEEN 15000 AND 2000000) IS TRUE AS "range:salary_usd_annual",
        implausible_hire_date AS "date_range:hire_date",
        manager_id IS NOT NULL AND (manager_id IN (SELECT employee_id FROM email_survivors)) IS NOT TRUE
            AS "foreign_key:manager_id->employee_id"
    FROM email_survivors
) ON COLUMNS(':') INTO NAME "check" VALUE fails
