-- uses: superiors, current_pay
SELECT reached AS manager_id, count(*) FILTER (steps = 1) AS direct_reports, count(*) AS total_reports,
    max(steps) AS levels_below, sum(coalesce(salary_usd_annual, 0)) AS salary_usd_total
FROM superiors LEFT JOIN current_pay USING (employee_id)
WHERE steps > 0
GROUP BY reached
