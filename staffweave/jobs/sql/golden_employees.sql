-- uses: email_survivors, probable_match_review
WITH look_alikes(id, paired) AS (
    SELECT record_1_id, true FROM probable_match_review UNION SELECT record_2_id, true FROM probable_match_review
)
SELECT employee_id, first_name, last_name, full_name, email, department, role, hire_date, country, employment_type,
    employment_status, manager_id, source_system, company_origin, source_systems,
    if(paired AND dedup_method = 'single_source', 'fuzzy_name', dedup_method) AS dedup_method,
    implausible_hire_date, base_salary, currency, pay_frequency, bonus_target_pct, effective_date, salary_usd_annual,
    plan_type, coverage_level, enrollment_date, premium_employee, premium_employer
FROM email_survivors LEFT JOIN look_alikes ON id IS NOT DISTINCT FROM employee_id
