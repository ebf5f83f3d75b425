-- uses: staff_numbers, email_keys
SELECT email_key, count(DISTINCT digits) AS employee_ids, 'GT-' || min(digits) AS first_employee_id,
    min(changed_at) AS first_changed_at
FROM (
    SELECT employee_id AS raw, email, changed_at FROM hris_changes
    UNION ALL SELECT employee_id, email, NULL FROM hris_rows
) JOIN staff_numbers USING (raw) JOIN email_keys USING (email)
WHERE email_key != ''
GROUP BY email_key HAVING employee_ids > 1 AND first_changed_at IS NOT NULL
