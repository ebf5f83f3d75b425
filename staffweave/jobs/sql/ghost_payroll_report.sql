-- uses: stage_employees, dedup_payroll
WITH first_records AS (
    SELECT * FROM stage_employees
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY source_system != 'gt_hris', row_no) = 1
), usable AS (
    SELECT * FROM stage_employees WHERE department IS NOT NULL AND country IS NOT NULL
)
SELECT p.employee_id AS payroll_employee_id, concat_ws(' ', e.first_name, e.last_name) AS name, salary_usd_annual,
    'Payroll record with no matching HRIS employee' AS ghost_flag_reason
FROM dedup_payroll p
JOIN annual_salary_usd USING (row_no)
ANTI JOIN usable ON usable.employee_id IS NOT DISTINCT FROM p.employee_id
LEFT JOIN first_records e ON e.employee_id IS NOT DISTINCT FROM p.employee_id
