-- uses: stage_employees, email_keys
WITH compared AS (
    SELECT employee_id, row_no, first_name, last_name, email_key AS email, department, role, country,
        employment_type, manager_id
    FROM stage_employees LEFT JOIN email_keys USING (email)
    WHERE employee_id IS NOT NULL
), lists AS (
    SELECT employee_id, field, list(value ORDER BY row_no) AS seen,
        count(DISTINCT value) AS distinct_values, count(*) - count(value) AS null_rows
    FROM compared UNPIVOT INCLUDE NULLS (
        value FOR field IN (first_name, last_name, email, department, role, country, employment_type, manager_id)
    )
    GROUP BY ALL
)
SELECT employee_id, field, distinct_values, null_rows, seen[1] AS kept_value,
    [other FOR other IN seen IF other IS NOT NULL AND other IS DISTINCT FROM seen[1]][1] AS other_value
FROM lists WHERE distinct_values + sign(null_rows) > 1
