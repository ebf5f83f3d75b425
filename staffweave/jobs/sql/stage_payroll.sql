-- uses: staff_numbers, timestamps, annual_salary_usd
SELECT row_no, 'GT-' || digits AS employee_id, amount AS base_salary, p.currency, p.pay_frequency, bonus_target_pct,
    parsed AS effective_date, source, 'payroll' AS source_system, 'payroll' AS source_systems
FROM payroll_rows p
JOIN annual_salary_usd USING (row_no)
LEFT JOIN staff_numbers id ON id.raw = p.employee_id
LEFT JOIN timestamps t ON t.raw = p.effective_date
WHERE p.employee_id IS NOT NULL
