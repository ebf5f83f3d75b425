-- uses: employee_roster
WITH people AS (
    SELECT employee_id, first_name, last_name, hire_date FROM employee_roster
), pairs AS (
    SELECT one, two FROM people one
    JOIN people two ON one.hire_date BETWEEN two.hire_date - INTERVAL 32 DAYS AND two.hire_date + INTERVAL 32 DAYS
)
{{matches_among_pairs}}
