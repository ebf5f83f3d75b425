-- uses: employee_roster, upsert_hris_changes
WITH people AS (
    SELECT employee_id, first_name, last_name, hire_date, false AS is_new FROM employee_roster
    UNION ALL
    SELECT employee_id, first_name, last_name, hire_date, true
    FROM upsert_hris_changes ANTI JOIN employee_roster USING (employee_id)
), pairs AS (
    SELECT one, two FROM people one
    JOIN people two ON date_trunc('month', one.hire_date) = date_trunc('month', two.hire_date)
    WHERE one.is_new OR two.is_new
)
{{matches_among_pairs}}
