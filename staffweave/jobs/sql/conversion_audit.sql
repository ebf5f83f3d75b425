-- uses: align_employee_schemas, timestamps, annual_salary_usd
WITH results AS (
    SELECT source_system, field, raw, parsed IS NOT NULL AS done, implausible AS odd
    FROM (
        SELECT source_system, 'hire_date' AS field, hire_date AS raw FROM align_employee_schemas
        UNION ALL SELECT 'payroll', 'effective_date', effective_date FROM payroll_rows
        UNION ALL SELECT 'benefits', 'enrollment_date', enrollment_date FROM benefit_enrollments
    ) LEFT JOIN timestamps USING (raw)
    UNION ALL
    SELECT 'payroll', 'base_salary', base_salary, salary_usd_annual IS NOT NULL,
        salary_usd_annual NOT BETWEEN 15000 AND 2000000
    FROM annual_salary_usd
)
SELECT source_system, field, count(*) AS total, count(*) FILTER (raw IS NULL) AS absent,
    count(*) FILTER (done) AS converted, count(raw) FILTER (NOT done) AS failed, count(*) FILTER (odd) AS implausible
FROM results GROUP BY ALL
