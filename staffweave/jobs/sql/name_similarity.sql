-- uses: standardize_names, parse_dates
WITH people AS (
    SELECT source_system, row_no, nullif(concat_ws(' ', first_name, last_name), '') AS name, parsed_at
    FROM standardize_names JOIN parse_dates USING (source_system, row_no)
), pairs AS (
    SELECT review_id, one.name AS name_1, two.name AS name_2,
        floor((epoch_us(one.parsed_at) - epoch_us(two.parsed_at)) / 86400e6)::INT AS hire_date_diff_days
    FROM match_reviews
    LEFT JOIN people one ON one.source_system = 'gt_hris' AND one.row_no = hris_row_no
    LEFT JOIN people two ON two.source_system = 'ac_hris' AND two.row_no = acquired_row_no
), scores AS (
    SELECT review_id, {{similarity_score}} AS similarity_score
    FROM pairs WHERE name_1 IS NOT NULL AND name_2 IS NOT NULL
)
SELECT review_id, name_1, name_2, similarity_score, hire_date_diff_days FROM pairs LEFT JOIN scores USING (review_id)
