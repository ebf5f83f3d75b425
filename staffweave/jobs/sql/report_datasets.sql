-- uses: headcount_by_department, headcount_by_country, salary_box_by_type, tenure_histogram
-- uses: enrollment_rate_by_department, quality_report
SELECT 'department' AS dataset, department AS label, headcount::DOUBLE AS value FROM headcount_by_department
UNION ALL SELECT 'country', country, headcount FROM headcount_by_country
UNION ALL SELECT 'salary', employment_type, median FROM salary_box_by_type
UNION ALL SELECT 'tenure', bin::VARCHAR, employees FROM tenure_histogram
UNION ALL SELECT 'enrollment', department, enrollment_rate FROM enrollment_rate_by_department
UNION ALL SELECT 'quality_passed', "check", passed FROM quality_report
UNION ALL SELECT 'quality_failed', "check", failed FROM quality_report
