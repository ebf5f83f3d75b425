-- The key by which every e-mail address is compared.
-- uses: align_employee_schemas
SELECT email, lower(regexp_replace(email, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')) AS email_key
FROM (SELECT email FROM align_employee_schemas UNION SELECT email FROM hris_changes)
