-- uses: email_survivors
SELECT department, count(*) AS headcount, row_number() OVER (ORDER BY count(*), department)::INT AS position
FROM email_survivors GROUP BY department
