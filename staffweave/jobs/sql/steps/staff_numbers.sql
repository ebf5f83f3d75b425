-- The padded digits of every spelling of a staff number that has any.
-- uses: align_employee_schemas
WITH spellings(raw) AS (
    SELECT unnest([employee_id, manager_id]) FROM align_employee_schemas
    UNION SELECT unnest([employee_id, manager_id]) FROM hris_changes
    UNION SELECT employee_id FROM payroll_rows
    UNION SELECT employee_id FROM benefit_enrollments
), runs AS (
    SELECT raw, regexp_extract(regexp_replace(raw, '[\s\v\x{85}\pZ]', '', 'g'), '[0-9]+') AS run FROM spellings
)
SELECT raw, repeat('0', greatest(6 - length(run), 0)) || run AS digits FROM runs WHERE run != ''
