-- uses: namespace_ids
WITH RECURSIVE decisions AS (
    SELECT * FROM match_reviews WHERE same_person IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY hris_row_no, acquired_row_no ORDER BY reviewed_at DESC NULLS LAST, review_id DESC
    ) = 1
), links(a, b) AS (
    SELECT unnest([one.employee_id, two.employee_id]), unnest([two.employee_id, one.employee_id])
    FROM decisions
    JOIN namespace_ids one ON one.source_system = 'gt_hris' AND one.row_no = hris_row_no
    JOIN namespace_ids two ON two.source_system = 'ac_hris' AND two.row_no = acquired_row_no
    WHERE same_person AND one.employee_id IS NOT NULL AND two.employee_id IS NOT NULL
), reach(origin, a) AS (
    SELECT employee_id, employee_id FROM namespace_ids WHERE employee_id IS NOT NULL
    UNION SELECT origin, b FROM reach JOIN links USING (a)
)
SELECT a AS employee_id, min(origin) AS person_id, count(*) AS person_ids FROM reach GROUP BY a
