-- uses: align_employee_schemas, code_spellings
SELECT source_system, row_no, cleaned, s.department
FROM align_employee_schemas a LEFT JOIN code_spellings s ON s.raw = a.department
