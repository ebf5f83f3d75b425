-- uses: superiors, email_survivors
WITH nearest AS (
    SELECT employee_id AS missing_id, arg_min(reached, steps) AS proposed_manager_id, min(steps) AS steps_up
    FROM superiors WHERE reached IN (SELECT employee_id FROM email_survivors)
    GROUP BY employee_id
)
SELECT g.employee_id, g.manager_id, proposed_manager_id, steps_up
FROM email_survivors g
ANTI JOIN email_survivors boss ON boss.employee_id = g.manager_id
LEFT JOIN nearest ON missing_id = g.manager_id AND proposed_manager_id IS DISTINCT FROM g.employee_id
WHERE g.manager_id IS NOT NULL
