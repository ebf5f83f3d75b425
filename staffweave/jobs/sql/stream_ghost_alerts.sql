-- uses: stage_employees, stage_payroll
WITH known AS (
    SELECT employee_id FROM stage_employees
    WHERE source_system = 'gt_hris' AND department IS NOT NULL AND country IS NOT NULL
)
SELECT employee_id AS payroll_employee_id, count(*) AS payroll_row_count, min(row_no) AS first_row_no,
    max(row_no) AS last_row_no, first(salary_usd_annual ORDER BY row_no) AS salary_usd_annual
FROM stage_payroll JOIN annual_salary_usd USING (row_no) ANTI JOIN known USING (employee_id)
WHERE employee_id IS NOT NULL
GROUP BY employee_id
