-- uses: align_employee_schemas, person_names
SELECT source_system, row_no, given.standard AS first_name, family.standard AS last_name
FROM align_employee_schemas a
LEFT JOIN person_names given ON given.raw = a.first_name
LEFT JOIN person_names family ON family.raw = a.last_name
