-- uses: email_survivors, current_pay, dedup_payroll
SELECT employee_id, company_origin, g.salary_usd_annual AS golden_salary_usd, p.salary_usd_annual AS current_salary_usd,
    golden_row_no, p.row_no AS current_row_no,
    CASE
        WHEN golden_row_no IS NULL THEN 'not_attached'
        WHEN payer = 'AC' THEN 'other_company'
        WHEN current_row_no IS NULL THEN 'not_in_force'
        WHEN golden_salary_usd IS NULL OR current_salary_usd IS NULL THEN 'unconvertible'
        ELSE 'superseded'
    END AS cause
FROM email_survivors g
LEFT JOIN current_pay p USING (employee_id)
LEFT JOIN (
    SELECT d.employee_id AS paid_id, row_no AS golden_row_no, source AS payer
    FROM dedup_payroll d JOIN payroll_rows USING (row_no)
) ON paid_id IS NOT DISTINCT FROM g.employee_id
WHERE golden_salary_usd IS DISTINCT FROM current_salary_usd
