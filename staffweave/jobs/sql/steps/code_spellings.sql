-- Every department or employment type text, squeezed, and what it means as either.
-- uses: align_employee_schemas
WITH spellings(raw) AS (
    SELECT unnest([department, employment_type]) FROM align_employee_schemas
    UNION SELECT unnest([department, employment_type]) FROM hris_changes
), squeezed AS (
    SELECT raw, trim(regexp_replace(raw, '[\s\v\x{85}\pZ]+', ' ', 'g')) AS cleaned FROM spellings
)
SELECT raw, cleaned,
    coalesce(
        (SELECT a.department FROM department_aliases a WHERE a.spelling = cleaned),
        (SELECT a.department FROM department_aliases a WHERE a.spelling = lower(cleaned)),
        (SELECT min(a.department) FROM department_aliases a WHERE a.department = cleaned)
    ) AS department,
    CASE
        WHEN lower(cleaned) IN ('ft', 'full-time', 'full time') THEN 'Full-Time'
        WHEN lower(cleaned) IN ('pt', 'part-time', 'part time') THEN 'Part-Time'
        WHEN lower(cleaned) IN ('contractor', 'contract') THEN 'Contractor'
    END AS employment_type
FROM squeezed
