-- uses: employee_roster, stage_benefits
WITH chosen AS (
    SELECT * FROM stage_benefits WHERE employee_id IS NOT NULL AND plan_type IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY employee_id, plan_type ORDER BY enrollment_date DESC NULLS LAST, row_no DESC
    ) = 1
)
SELECT coalesce(department, '(Unknown)') AS department, plan_type, count(*) AS members,
    sum(coalesce(premium_employee, 0)) AS premium_employee_total,
    sum(coalesce(premium_employer, 0)) AS premium_employer_total
FROM chosen LEFT JOIN employee_roster USING (employee_id)
GROUP BY 1, 2
