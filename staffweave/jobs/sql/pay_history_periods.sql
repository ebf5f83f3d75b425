-- uses: dated_pay
SELECT employee_id, effective_date AS valid_from, lead(effective_date) OVER history AS valid_to, row_no,
    salary_usd_annual, lag(salary_usd_annual) OVER history AS previous_salary_usd
FROM dated_pay
WHERE row_no IN (SELECT max(row_no) FROM dated_pay GROUP BY employee_id, effective_date)
WINDOW history AS (PARTITION BY employee_id ORDER BY effective_date)
