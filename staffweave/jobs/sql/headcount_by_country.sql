-- uses: email_survivors
SELECT country, count(*) AS headcount, row_number() OVER (ORDER BY count(*) DESC, country)::INT AS position
FROM email_survivors GROUP BY country QUALIFY position <= 20
