-- uses: namespace_ids, standardize_names, map_departments, standardize_employment_types, parse_dates
SELECT source_system, row_no, ids.employee_id, names.first_name, names.last_name, full_name, email, units.department,
    role, parsed_at AS hire_date, country, kinds.employment_type, employment_status, ids.manager_id,
    if(source_system = 'ac_hris', 'AC', 'GT') AS company_origin, source_system AS source_systems,
    'single_source' AS dedup_method, implausible AS implausible_hire_date
FROM align_employee_schemas
JOIN namespace_ids ids USING (source_system, row_no)
JOIN standardize_names names USING (source_system, row_no)
JOIN map_departments units USING (source_system, row_no)
JOIN standardize_employment_types kinds USING (source_system, row_no)
JOIN parse_dates USING (source_system, row_no)
