-- uses: stage_employees, dedup_payroll, stage_benefits
SELECT e.source_system, e.row_no, b.row_no AS benefit_row_no,
    e.* EXCLUDE (source_system, row_no) REPLACE (
        e.source_system || if(p.base_salary IS NULL, '', ',payroll') || if(b.plan_type IS NULL, '', ',benefits')
            AS source_systems
    ),
    p.base_salary, p.currency, p.pay_frequency, p.bonus_target_pct, p.effective_date, s.salary_usd_annual,
    b.plan_type, b.coverage_level, b.enrollment_date, b.premium_employee, b.premium_employer
FROM stage_employees e
LEFT JOIN dedup_payroll p ON p.employee_id IS NOT DISTINCT FROM e.employee_id
LEFT JOIN annual_salary_usd s ON s.row_no = p.row_no
LEFT JOIN stage_benefits b ON b.employee_id IS NOT DISTINCT FROM e.employee_id
