-- uses: employee_roster, email_keys
SELECT email_key,
    count(*) FILTER (company_origin = 'GT') AS gt_employees, count(*) FILTER (company_origin = 'AC') AS ac_employees,
    min(employee_id) FILTER (company_origin = 'GT') AS first_gt_id,
    min(employee_id) FILTER (company_origin = 'AC') AS first_ac_id,
    count(DISTINCT lower(name)) FILTER (name != '') AS distinct_names
FROM employee_roster JOIN email_keys USING (email)
WHERE email_key != ''
GROUP BY email_key HAVING gt_employees > 0 AND ac_employees > 0
