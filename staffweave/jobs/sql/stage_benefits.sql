-- uses: staff_numbers, timestamps
SELECT row_no, 'GT-' || digits AS employee_id, plan_type, coverage_level, parsed AS enrollment_date,
    try_cast(regexp_extract(
        COLUMNS('^premium_'), '^[\s\v\x{85}\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v\x{85}\pZ]*$', 1
    ) AS DOUBLE),
    'benefits' AS source_system, 'benefits' AS source_systems
FROM benefit_enrollments b
LEFT JOIN staff_numbers id ON id.raw = b.employee_id
LEFT JOIN timestamps t ON t.raw = b.enrollment_date
