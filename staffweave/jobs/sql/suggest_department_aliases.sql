-- uses: unmapped_values_audit
WITH unmapped AS (
    SELECT value AS name_1, sum(row_count)::BIGINT AS row_count
    FROM unmapped_values_audit WHERE field = 'department' GROUP BY value
), scores AS (
    SELECT name_1, name_2, department, {{similarity_score}} AS similarity_score
    FROM unmapped, (SELECT spelling AS name_2, department FROM department_aliases)
), best AS (
    SELECT * FROM scores WHERE similarity_score >= 75
    QUALIFY row_number() OVER (PARTITION BY name_1 ORDER BY similarity_score DESC, name_2) = 1
)
SELECT name_1 AS spelling, row_count, name_2 AS closest_spelling, department, similarity_score
FROM unmapped LEFT JOIN best USING (name_1)
