-- The payroll rows with an id and a date, filed under the paying company.
-- uses: stage_payroll
SELECT if(source = 'AC', 'AC', 'GT') || employee_id[3:] AS employee_id, row_no, p.base_salary, p.currency,
    p.pay_frequency, bonus_target_pct, effective_date, salary_usd_annual
FROM stage_payroll p JOIN annual_salary_usd USING (row_no)
WHERE p.employee_id IS NOT NULL AND effective_date IS NOT NULL
