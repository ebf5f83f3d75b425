-- uses: superiors
WITH ends AS (
    SELECT *, list_position(visited, next_id) AS returns_to FROM superiors
    QUALIFY steps = max(steps) OVER (PARTITION BY employee_id)
)
SELECT employee_id, manager_id,
    CASE
        WHEN next_id IS NULL THEN 'complete'
        WHEN returns_to = 1 THEN 'in_cycle'
        WHEN returns_to > 1 THEN 'under_cycle'
        ELSE 'broken'
    END AS status,
    if(returns_to IS NULL, reached, list_min(visited[returns_to:])) AS top_id,
    if(returns_to IS NULL, steps, NULL) AS depth
FROM employee_roster JOIN ends USING (employee_id)
