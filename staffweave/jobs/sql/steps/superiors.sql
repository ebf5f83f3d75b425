-- Everyone whom each roster employee reaches along manager links, themselves included, and in how many steps.
-- uses: employee_roster
WITH RECURSIVE line(employee_id, reached, next_id, steps, visited) AS (
    SELECT employee_id, employee_id, manager_id, 0, [employee_id] FROM employee_roster
    UNION ALL
    SELECT line.employee_id, boss.employee_id, boss.manager_id, steps + 1, list_append(visited, boss.employee_id)
    FROM line JOIN employee_roster boss ON boss.employee_id = line.next_id
    WHERE NOT list_contains(visited, boss.employee_id)
)
SELECT * FROM line
