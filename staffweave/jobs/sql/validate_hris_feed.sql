-- uses: timestamps
WITH verdicts AS (
    UNPIVOT (
        SELECT
            employee_id IS NULL AS "not_null:employee_id",
            country IS NULL AS "not_null:country",
            count(*) OVER (PARTITION BY employee_id) > 1 AS "unique:employee_id",
            count(*) OVER (PARTITION BY email) > 1 AS "unique:email",
            (employment_type NOT IN ('Full-Time', 'Part-Time', 'Contractor')) IS TRUE AS "in_set:employment_type",
            regexp_full_match(email, '[\w.+-]+@[\w-]+\.[\w.]+') IS NOT TRUE AS "regex:email",
            hire_date IS NOT NULL AND implausible IS NOT FALSE AS "date_range:hire_date",
            manager_id IS NOT NULL AND (manager_id IN (SELECT employee_id FROM hris_rows)) IS NOT TRUE
                AS "foreign_key:manager_id->employee_id"
        FROM hris_rows LEFT JOIN timestamps ON raw = hire_date
    ) ON COLUMNS(*) INTO NAME "check" VALUE fails
)
{{report_of_verdicts}}
