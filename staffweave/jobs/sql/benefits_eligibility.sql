-- uses: employee_roster, stage_benefits
SELECT b.row_no, employee_id, plan_type, enrollment_date, hire_date, employment_type,
    CASE
        WHEN employee_id IS NULL THEN 'no_id'
        WHEN r.row_no IS NULL THEN 'no_employee'
        WHEN enrollment_date IS NULL OR hire_date IS NULL THEN 'undated'
        WHEN enrollment_date::DATE < hire_date::DATE THEN 'before_hire'
        ELSE 'eligible'
    END AS finding
FROM stage_benefits b LEFT JOIN employee_roster r USING (employee_id)
