-- uses: probable_match_review
WITH RECURSIVE links(a, b, score) AS (
    SELECT unnest([record_1_id, record_2_id]), unnest([record_2_id, record_1_id]), similarity_score
    FROM probable_match_review WHERE record_2_id IS NOT NULL
), reach(origin, a) AS (
    SELECT a, a FROM links
    UNION SELECT origin, b FROM reach JOIN links USING (a)
), placed AS (
    SELECT * FROM links JOIN (SELECT a, min(origin) AS case_id FROM reach GROUP BY a) USING (a)
), cases AS (
    SELECT case_id, count(DISTINCT a) AS case_size, count(*) FILTER (a < b) AS case_pairs FROM placed GROUP BY case_id
)
SELECT a AS employee_id, case_id, case_size, case_pairs, max(score) AS best_score
FROM placed JOIN cases USING (case_id) GROUP BY ALL
