-- uses: employee_roster, current_pay
SELECT company_origin, coalesce(department, '(Unknown)') AS department, coalesce(role, '(Unknown)') AS role,
    count(*) AS headcount, count(salary_usd_annual) AS paid_headcount,
    sum(coalesce(salary_usd_annual, 0)) AS salary_usd_total,
    sum(coalesce(salary_usd_annual, 0) * coalesce(bonus_target_pct, 0) / 100) AS bonus_usd_total
FROM employee_roster LEFT JOIN current_pay USING (employee_id)
GROUP BY 1, 2, 3
