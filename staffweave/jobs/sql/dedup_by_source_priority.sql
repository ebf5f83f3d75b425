-- uses: staff_numbers
WITH stacked(raw, source, trust, number) AS (
    SELECT employee_id, 'gt_hris', 1, row_no FROM hris_rows
    UNION ALL SELECT employee.identifier, 'ac_hris', 2, row_no FROM acquired_records
    UNION ALL SELECT employee_id, 'payroll', 3, row_no FROM payroll_rows
    UNION ALL SELECT employee_id, 'benefits', 4, row_no FROM benefit_enrollments
    UNION ALL SELECT employee_id, 'changes', 5, change_id FROM hris_changes
), per_source AS (
    SELECT if(source = 'ac_hris', 'AC-', 'GT-') || digits AS employee_id, source, trust,
        min(number) AS number, count(*) AS size
    FROM stacked JOIN staff_numbers USING (raw) GROUP BY ALL
)
SELECT employee_id, arg_min(source, trust) AS source_system, arg_min(number, trust) AS row_no,
    string_agg(source, ',' ORDER BY trust) AS source_systems, sum(size)::BIGINT AS row_count,
    if(row_count > 1, 'exact_id', 'single_source') AS dedup_method
FROM per_source GROUP BY employee_id
