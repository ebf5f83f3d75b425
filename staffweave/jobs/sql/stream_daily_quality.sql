-- uses: clean_changes
SELECT changed_at::DATE AS day, count(*) AS total,
    total - count(employee_id) AS missing_id,
    total - count(department) AS missing_department,
    total - count(country) AS missing_country,
    total - count(*) FILTER (regexp_full_match(email, '[\w.+-]+@[\w-]+\.[\w.]+')) AS bad_email,
    count(*) FILTER (hire_date NOT BETWEEN '1970-01-01' AND '2026-01-01') AS implausible_hire,
    if(
        sign(missing_id) + sign(missing_department) + sign(missing_country) + sign(bad_email) + sign(implausible_hire) > 2,
        'FAIL', 'PASS'
    ) AS gate
FROM clean_changes WHERE change_type IS DISTINCT FROM 'leave'
GROUP BY day
