-- uses: align_employee_schemas, staff_numbers
SELECT source_system, row_no,
    if(source_system = 'ac_hris', 'AC-', 'GT-') || id.digits AS employee_id,
    if(source_system = 'ac_hris', 'AC-', 'GT-') || boss.digits AS manager_id
FROM align_employee_schemas a
LEFT JOIN staff_numbers id ON id.raw = a.employee_id
LEFT JOIN staff_numbers boss ON boss.raw = a.manager_id
