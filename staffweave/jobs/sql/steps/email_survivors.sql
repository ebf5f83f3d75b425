-- Of the id survivors the first per e-mail key, with all its columns.
-- uses: id_survivors, email_keys
WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY employee_id NULLS LAST) AS place FROM id_survivors
), addresses AS (
    SELECT min(place) AS place, count(email_key) > 1 AS shared,
        flatten(list(string_split(source_systems, ',') ORDER BY place)) AS pieces
    FROM ranked LEFT JOIN email_keys USING (email) GROUP BY email_key
)
SELECT * EXCLUDE (shared, place, pieces) REPLACE (
    CASE
        WHEN shared THEN array_to_string(list_filter(pieces, lambda piece, i: list_position(pieces, piece) = i), ',')
        ELSE source_systems
    END AS source_systems,
    if(shared, 'email_match', dedup_method) AS dedup_method
)
FROM ranked JOIN addresses USING (place)
