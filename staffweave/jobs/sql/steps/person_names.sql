-- The standard spelling of every first and last name.
-- uses: align_employee_schemas
WITH spellings(raw) AS (
    SELECT unnest([first_name, last_name]) FROM align_employee_schemas
    UNION SELECT unnest([first_name, last_name]) FROM hris_changes
)
SELECT raw, nullif(array_to_string([
    CASE
        WHEN contains(word, '''')
            THEN array_to_string([upper(piece[1]) || lower(piece[2:]) FOR piece IN string_split(word, '''')], '''')
        ELSE array_to_string([
            CASE
                WHEN lower(piece) IN ('van', 'der', 'de', 'da', 'di', 'la', 'le', 'du', 'von', 'den') THEN lower(piece)
                WHEN lower(piece) LIKE 'mc_%' THEN 'Mc' || upper(piece[3]) || lower(piece[4:])
                ELSE upper(piece[1]) || lower(piece[2:])
            END
            FOR piece IN string_split(word, '-')
        ], '-')
    END
    FOR word IN regexp_extract_all(nfc_normalize(raw), '[^\s\v\x{85}\pZ]+')
], ' '), '') AS standard
FROM spellings
