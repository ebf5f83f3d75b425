-- uses: employee_roster, clean_changes
WITH events AS (
    SELECT employee_id, changed_at, department, role, country, manager_id,
        if(change_type = 'leave', 'gone', to_json([department, role, country, manager_id])::VARCHAR) AS state
    FROM (
        SELECT * FROM employee_roster WHERE company_origin = 'GT'
        UNION ALL BY NAME
        SELECT * FROM clean_changes WHERE employee_id IS NOT NULL
        QUALIFY change_id = max(change_id) OVER (PARTITION BY employee_id, changed_at)
    )
), turns AS (
    SELECT * FROM events
    QUALIFY state != lag(state, 1, 'gone') OVER (PARTITION BY employee_id ORDER BY changed_at NULLS FIRST)
)
SELECT employee_id, (count(*) FILTER (state != 'gone') OVER timeline)::INT AS version_no,
    changed_at AS valid_from, lead(changed_at) OVER timeline AS valid_to, department, role, country, manager_id
FROM turns
WINDOW timeline AS (PARTITION BY employee_id ORDER BY changed_at NULLS FIRST)
QUALIFY state != 'gone'
