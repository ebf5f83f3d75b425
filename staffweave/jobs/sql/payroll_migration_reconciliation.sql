-- uses: employee_roster, current_pay
SELECT employee_id,
    CASE
        WHEN r.row_no IS NULL THEN 'no_employee'
        WHEN p.row_no IS NULL THEN 'no_pay'
        WHEN salary_usd_annual IS NULL THEN 'unconvertible'
        WHEN salary_usd_annual < 15000 OR salary_usd_annual > 2000000 THEN 'out_of_band'
        ELSE 'ready'
    END AS status,
    name, department, country, p.row_no AS payroll_row_no, salary_usd_annual
FROM employee_roster r FULL JOIN current_pay p USING (employee_id)
