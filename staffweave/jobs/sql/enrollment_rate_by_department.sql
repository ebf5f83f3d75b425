-- uses: email_survivors
SELECT department, count(*) FILTER (enrolled) AS enrolled_count, count(*) AS total,
    enrolled_count / total AS enrollment_rate
FROM (SELECT department, employee_id[4:] IN (SELECT employee_id[4:] FROM stage_benefits) AS enrolled FROM email_survivors)
GROUP BY department ORDER BY enrollment_rate DESC, department LIMIT 20
