-- What every date text in the sources means.
-- uses: align_employee_schemas
WITH spellings(raw) AS (
    SELECT hire_date FROM align_employee_schemas
    UNION SELECT hire_date FROM hris_changes
    UNION SELECT effective_date FROM payroll_rows
    UNION SELECT enrollment_date FROM benefit_enrollments
), tidy AS (
    SELECT raw, regexp_replace(raw, '^[\s\v\x{85}\pZ]+|Z?[\s\v\x{85}\pZ]*$', '', 'g') AS text FROM spellings
), pieces AS (
    SELECT *, regexp_extract(
        text,
        '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)(?:([+-])([01]\d|2[0-3]):([0-5]\d))?$',
        ['clock', 'sign', 'hours', 'minutes']
    ) AS iso
    FROM tidy
)
SELECT raw,
    CASE
        WHEN regexp_full_match(text, '\d{4}-\d\d?-\d\d?') THEN try_strptime(text, '%Y-%m-%d')
        WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') THEN try_strptime(text, '%m/%d/%Y')
        WHEN regexp_full_match(text, '\d\d?-[A-Za-z]{3}-\d{4}') THEN try_strptime(text, '%d-%b-%Y')
        ELSE try_cast(left(iso.clock, 26) AS TIMESTAMP) - to_minutes(
            coalesce(try_cast(iso.sign || iso.hours AS INT) * 60 + try_cast(iso.sign || iso.minutes AS INT), 0)
        )
    END AS parsed,
    parsed < TIMESTAMP '1970-01-01' OR parsed > TIMESTAMP '2026-01-01' AS implausible
FROM pieces
