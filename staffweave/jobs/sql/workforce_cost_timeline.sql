-- uses: employee_history, employee_roster, pay_history_periods
WITH spells AS (
    SELECT employee_id, 'GT' AS company_origin, h.department, coalesce(valid_from, hire_date) AS valid_from, valid_to
    FROM employee_history h LEFT JOIN employee_roster USING (employee_id)
    UNION ALL
    SELECT employee_id, company_origin, department, hire_date, NULL FROM employee_roster WHERE company_origin = 'AC'
)
SELECT instant::DATE AS month, company_origin, coalesce(s.department, '(Unknown)') AS department,
    count(*) AS headcount, count(salary_usd_annual) AS paid_headcount,
    coalesce(sum(salary_usd_annual), 0) AS salary_usd_total
FROM generate_series(TIMESTAMP '1970-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) months(instant)
JOIN spells s ON s.valid_from <= instant AND instant < coalesce(s.valid_to, 'infinity')
LEFT JOIN pay_history_periods p
    ON p.employee_id = s.employee_id AND p.valid_from <= instant AND instant < coalesce(p.valid_to, 'infinity')
GROUP BY ALL
