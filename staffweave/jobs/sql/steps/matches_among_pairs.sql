-- The end of a statement that has listed pairs(one, two) of people: those who match. Levenshtein distance, which
-- DuckDB counts in bytes, never exceeds the insertions and deletions needed, and only spares the slow score.
SELECT record_1_id, record_2_id, name_1, name_2,
    CASE
        WHEN levenshtein(
            regexp_replace(lower(name_1), '[^[:ascii:]]', '?', 'g'),
            regexp_replace(lower(name_2), '[^[:ascii:]]', '?', 'g')
        ) <= 0.12 * length(name_1 || name_2) THEN {{similarity_score}}
    END AS similarity_score,
    hire_date_diff_days, 'HR review' AS recommended_action
FROM (
    SELECT one.employee_id AS record_1_id, two.employee_id AS record_2_id,
        concat_ws(' ', one.first_name, one.last_name) AS name_1,
        concat_ws(' ', two.first_name, two.last_name) AS name_2,
        floor((epoch_us(one.hire_date) - epoch_us(two.hire_date)) / 86400e6)::INT AS hire_date_diff_days
    FROM pairs
)
WHERE (record_1_id < record_2_id OR record_1_id IS NOT NULL AND record_2_id IS NULL)
    AND name_1 != '' AND name_2 != '' AND hire_date_diff_days BETWEEN -30 AND 30 AND similarity_score >= 88
