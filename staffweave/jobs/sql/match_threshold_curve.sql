-- uses: name_similarity
SELECT threshold::INT AS threshold,
    count(*) FILTER (same_person AND similarity_score >= threshold) AS true_matches,
    count(*) FILTER (NOT same_person AND similarity_score >= threshold) AS false_matches,
    count(*) FILTER (same_person) - true_matches AS missed_matches,
    true_matches / nullif(true_matches + false_matches, 0) AS match_precision,
    true_matches / nullif(true_matches + missed_matches, 0) AS match_recall
FROM range(50, 101) t(threshold) LEFT JOIN (match_reviews JOIN name_similarity USING (review_id)) ON true
GROUP BY threshold
