-- uses: stage_payroll
SELECT employee_id, row_no, base_salary, currency, pay_frequency, bonus_target_pct, effective_date,
    row_count, if(row_count > 1, 'exact_id', 'single_source') AS dedup_method
FROM stage_payroll
JOIN (SELECT min(row_no) AS row_no, count(*) AS row_count FROM stage_payroll GROUP BY employee_id) USING (row_no)
