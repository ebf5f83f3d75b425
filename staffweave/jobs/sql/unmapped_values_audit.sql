-- uses: align_employee_schemas, code_spellings
SELECT source_system, field, value, count(*) AS row_count, min(row_no) AS first_row_no
FROM (
    SELECT source_system, row_no, 'department' AS field, cleaned AS value
    FROM align_employee_schemas a JOIN code_spellings s ON s.raw = a.department WHERE s.department IS NULL
    UNION ALL
    SELECT source_system, row_no, 'employment_type', lower(cleaned)
    FROM align_employee_schemas a JOIN code_spellings s ON s.raw = a.employment_type WHERE s.employment_type IS NULL
)
GROUP BY ALL
