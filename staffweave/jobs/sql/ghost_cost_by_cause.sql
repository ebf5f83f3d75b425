-- uses: ghost_payroll_report
WITH first_records AS (
    SELECT * FROM stage_employees
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY source_system != 'gt_hris', row_no) = 1
)
SELECT CASE
        WHEN row_no IS NULL THEN 'no_record' WHEN department IS NULL THEN 'missing_department' ELSE 'missing_country'
    END AS cause,
    count(*) AS ghosts, count(salary_usd_annual) AS with_salary,
    sum(salary_usd_annual) AS salary_usd_total, max(salary_usd_annual) AS salary_usd_max
FROM ghost_payroll_report LEFT JOIN first_records ON employee_id IS NOT DISTINCT FROM payroll_employee_id
GROUP BY ALL
