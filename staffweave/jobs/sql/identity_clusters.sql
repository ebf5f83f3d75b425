-- uses: namespace_ids, email_keys
WITH RECURSIVE records AS (
    SELECT source_system, row_no, ids.employee_id, nullif(email_key, '') AS email_key,
        row_number() OVER (ORDER BY source_system != 'gt_hris', row_no) AS place
    FROM align_employee_schemas JOIN namespace_ids ids USING (source_system, row_no) LEFT JOIN email_keys USING (email)
), links(a, b) AS (
    SELECT place, min(place) OVER (PARTITION BY employee_id) FROM records WHERE employee_id IS NOT NULL
    UNION SELECT place, min(place) OVER (PARTITION BY email_key) FROM records WHERE email_key IS NOT NULL
), reach(origin, place) AS (
    SELECT place, place FROM records
    UNION
    SELECT origin, b FROM reach JOIN (SELECT a, b FROM links UNION SELECT b, a FROM links) ON a = place AND b > origin
), clusters AS (
    SELECT place, min(origin) AS origin FROM reach GROUP BY place
)
SELECT r.source_system, r.row_no, r.employee_id, head.source_system AS cluster_source_system,
    head.row_no AS cluster_row_no, count(*) OVER (PARTITION BY origin) AS cluster_size
FROM records r JOIN clusters USING (place) JOIN records head ON head.place = origin
