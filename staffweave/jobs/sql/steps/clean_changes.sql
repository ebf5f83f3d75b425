-- Each change once, cleaned like a personnel record.
-- uses: staff_numbers, person_names, code_spellings, timestamps
SELECT DISTINCT change_id, changed_at, change_type, 'GT-' || id.digits AS employee_id,
    given.standard AS first_name, family.standard AS last_name, email, unit.department, job_title AS role,
    hired.parsed AS hire_date, country, kind.employment_type, 'GT-' || boss.digits AS manager_id
FROM hris_changes c
LEFT JOIN staff_numbers id ON id.raw = c.employee_id
LEFT JOIN staff_numbers boss ON boss.raw = c.manager_id
LEFT JOIN person_names given ON given.raw = c.first_name
LEFT JOIN person_names family ON family.raw = c.last_name
LEFT JOIN code_spellings unit ON unit.raw = c.department
LEFT JOIN code_spellings kind ON kind.raw = c.employment_type
LEFT JOIN timestamps hired ON hired.raw = c.hire_date
