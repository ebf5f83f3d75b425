SELECT 'gt_hris' AS source_system, row_no, employee_id, first_name, last_name, NULL::VARCHAR AS full_name, email,
    department, job_title AS role, hire_date, country, employment_type, NULL::VARCHAR AS employment_status, manager_id
FROM hris_rows
UNION ALL
SELECT 'ac_hris', row_no, employee.identifier, name.first, name.last, name.full, contact.email,
    assignment.department, assignment.role, assignment.hire_timestamp, assignment.location,
    employment.type, employment.status, manager.employee_id
FROM acquired_records
