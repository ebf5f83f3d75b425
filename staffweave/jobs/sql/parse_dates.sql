-- uses: align_employee_schemas, timestamps
SELECT source_system, row_no, parsed AS parsed_at, implausible IS TRUE AS implausible
FROM (
    SELECT source_system, row_no, hire_date AS raw FROM align_employee_schemas
    UNION ALL SELECT 'payroll', row_no, effective_date FROM payroll_rows
    UNION ALL SELECT 'benefits', row_no, enrollment_date FROM benefit_enrollments
) LEFT JOIN timestamps USING (raw)
