-- The first usable unified row of each id, with all its columns.
-- uses: unify_employees
WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY source_system != 'gt_hris', row_no, benefit_row_no) AS place
    FROM unify_employees WHERE department IS NOT NULL AND country IS NOT NULL
), ids AS (
    SELECT min(place) AS place, count(*) AS members,
        flatten(list(string_split(source_systems, ',') ORDER BY place)) AS pieces
    FROM ranked GROUP BY employee_id
)
SELECT * EXCLUDE (members, place, pieces) REPLACE (
    CASE
        WHEN employee_id IS NULL THEN source_systems
        ELSE array_to_string(list_filter(pieces, lambda piece, i: list_position(pieces, piece) = i), ',')
    END AS source_systems,
    if(members > 1, 'exact_id', 'single_source') AS dedup_method
)
FROM ranked JOIN ids USING (place)
