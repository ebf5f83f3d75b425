-- uses: email_survivors
SELECT (3 - bit_count(grouping(country, company_origin, kind)))::INT AS level,
    country, company_origin, kind AS employment_type, count(*) AS headcount
FROM (SELECT country, company_origin, coalesce(employment_type, '(Unknown)') AS kind FROM email_survivors)
GROUP BY ROLLUP (country, company_origin, kind)
