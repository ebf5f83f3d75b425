-- uses: email_survivors
WITH people AS (
    SELECT employee_id, first_name, last_name, hire_date FROM email_survivors
), pairs AS (
    SELECT one, two FROM people one
    JOIN people two ON date_trunc('month', one.hire_date) = date_trunc('month', two.hire_date)
)
{{matches_among_pairs}}
