-- uses: stage_payroll, namespace_ids
WITH verdicts AS (
    UNPIVOT (
        SELECT
            employee_id IS NULL AS "not_null:employee_id",
            p.base_salary IS NULL AS "not_null:base_salary",
            count(*) OVER (PARTITION BY employee_id) > 1 AS "unique:employee_id",
            (p.currency NOT IN ('USD', 'EUR', 'GBP')) IS TRUE AS "in_set:currency",
            (p.pay_frequency NOT IN ('Annual', 'Monthly', 'Bi-Weekly')) IS TRUE AS "in_set:pay_frequency",
            regexp_full_match(employee_id, '(GT|AC)-[0-9]{6}') IS NOT TRUE AS "regex:employee_id",
            (salary_usd_annual NOT BETWEEN 15000 AND 2000000) IS TRUE AS "range:salary_usd_annual",
            (effective_date NOT BETWEEN '1970-01-01' AND '2026-01-01') IS TRUE AS "date_range:effective_date",
            employee_id IS NOT NULL
                AND (employee_id IN (SELECT employee_id FROM namespace_ids WHERE source_system = 'gt_hris')) IS NOT TRUE
                AS "foreign_key:employee_id->hris_rows"
        FROM stage_payroll p JOIN annual_salary_usd USING (row_no)
    ) ON COLUMNS(*) INTO NAME "check" VALUE fails
)
{{report_of_verdicts}}
